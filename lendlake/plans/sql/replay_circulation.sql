-- Steps through the calls of each book one at a time, carrying its status and its new loans.
WITH RECURSIVE issues AS {{plans/issue_calls}},
calls AS (
    SELECT 'issue' AS kind, seq, issued_id AS request_id, issued_id, issued_book_isbn AS isbn,
           faulty, false AS stored
    FROM issues
    UNION ALL
    SELECT 'return', r.seq, return_id, r.issued_id,
           coalesce(l.issued_book_isbn, i.issued_book_isbn), r.faulty, l.issued_id IS NOT NULL
    FROM {{plans/return_calls}} r
    LEFT JOIN issued_status l ON l.issued_id = r.issued_id
    LEFT JOIN (SELECT * FROM issues WHERE NOT faulty) i ON i.issued_id = r.issued_id
),
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY seq, kind DESC) AS turn FROM calls
),
walk(isbn, turn, on_shelf, lent, kind, seq, request_id, outcome) AS (
    SELECT DISTINCT isbn, CAST(0 AS BIGINT), coalesce(status = 'yes', false),
           CAST([] AS VARCHAR[]), '', CAST(0 AS BIGINT), '', ''
    FROM turns LEFT JOIN books USING (isbn)
    UNION ALL
    SELECT isbn, turn,
           outcome = 'returned' AND coalesce(isbn IN (SELECT isbn FROM books), false)
               OR on_shelf AND outcome <> 'issued',
           if(outcome = 'issued', list_append(lent, issued_id), lent),
           kind, seq, request_id, outcome
    FROM (
        SELECT t.*, w.on_shelf, w.lent,
               CASE WHEN t.kind = 'issue' AND NOT w.on_shelf THEN 'unavailable'
                    WHEN t.faulty THEN 'invalid'
                    WHEN t.kind = 'issue' THEN 'issued'
                    WHEN t.stored OR list_contains(w.lent, t.issued_id) THEN 'returned'
                    ELSE 'unknown_loan' END AS outcome
        FROM walk w JOIN turns t ON t.isbn IS NOT DISTINCT FROM w.isbn AND t.turn = w.turn + 1
    )
)
SELECT kind, seq, request_id, if(kind = 'issue' OR outcome = 'returned', isbn, NULL) AS isbn,
       outcome
FROM walk
WHERE turn > 0
