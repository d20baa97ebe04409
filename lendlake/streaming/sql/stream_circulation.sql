WITH accepted AS (FROM {{plans/replay_circulation}} WHERE outcome IN ('issued', 'returned'))
SELECT isbn,
       CASE last(kind ORDER BY seq, kind DESC) WHEN 'issue' THEN 'no' WHEN 'return' THEN 'yes'
            ELSE status END AS status,
       count(*) FILTER (kind = 'issue') AS issued_calls,
       count(*) FILTER (kind = 'return') AS returned_calls, max(seq) AS last_seq
FROM books LEFT JOIN accepted USING (isbn)
GROUP BY isbn, books.status
