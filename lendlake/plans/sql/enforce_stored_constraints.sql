-- Each offered cell with the rules on its column; `parent` names the table that it refers to.
WITH cells AS (
    SELECT DISTINCT 'books' AS table_name, seq, 'isbn' AS column_name, isbn AS value,
           true AS is_key, 50 AS max_length, CAST(NULL AS VARCHAR) AS parent
    FROM book_changes WHERE op = 'insert'
    UNION SELECT 'issued_status', seq, 'issued_id', issued_id, true, 50, NULL FROM issue_requests
    UNION SELECT 'issued_status', seq, 'issued_member_id', issued_member_id, false, NULL, 'members'
          FROM issue_requests
    UNION SELECT 'issued_status', seq, 'issued_emp_id', issued_emp_id, false, NULL, 'employees'
          FROM issue_requests
    UNION SELECT 'issued_status', seq, 'issued_book_isbn', issued_book_isbn, false, NULL, 'books'
          FROM issue_requests
    UNION SELECT 'return_status', seq, 'return_id', return_id, true, 50, NULL FROM return_requests
    UNION SELECT 'return_status', seq, 'issued_id', issued_id, false, NULL, 'issued_status'
          FROM return_requests
    UNION SELECT 'return_status', seq, 'book_quality', book_quality, false, 15, NULL
          FROM return_requests
),
stored AS (SELECT table_name, fields[1] AS value FROM {{plans/base_rows}}),
own_faults AS (
    SELECT *, 'missing' AS violation FROM cells WHERE is_key AND value IS NULL
    UNION ALL SELECT *, 'too_long' FROM cells WHERE length(value) > max_length
    UNION ALL SELECT *, 'duplicate' FROM cells c
    WHERE is_key AND value IS NOT NULL
    QUALIFY seq > min(seq) OVER (PARTITION BY table_name, value)
         OR EXISTS (FROM stored s WHERE s.table_name = c.table_name AND s.value = c.value)
),
sound AS (FROM cells ANTI JOIN own_faults USING (table_name, seq) WHERE is_key),
with_books AS (FROM stored UNION SELECT table_name, value FROM sound WHERE table_name = 'books'),
orphan_loans AS (
    FROM cells c ANTI JOIN with_books p ON p.table_name = parent AND p.value = c.value
    WHERE table_name = 'issued_status' AND parent IS NOT NULL AND value IS NOT NULL
),
with_loans AS (
    FROM stored UNION SELECT table_name, value FROM sound ANTI JOIN orphan_loans USING (seq)
),
orphan_returns AS (
    FROM cells c ANTI JOIN with_loans p ON p.table_name = parent AND p.value = c.value
    WHERE parent = 'issued_status' AND value IS NOT NULL
)
SELECT table_name, seq, column_name, violation, value
FROM (
    FROM own_faults
    UNION ALL SELECT *, 'orphan' FROM orphan_loans
    UNION ALL SELECT *, 'orphan' FROM orphan_returns
)
