WITH repairs AS {{plans/repair_loan_references}},
repaired AS (
    SELECT issued_id, issued_date,
           coalesce(min(new_value) FILTER (column_name = 'issued_member_id'), issued_member_id)
               AS member,
           coalesce(min(new_value) FILTER (column_name = 'issued_emp_id'), issued_emp_id) AS emp,
           coalesce(min(new_value) FILTER (column_name = 'issued_book_isbn'), issued_book_isbn)
               AS book,
           EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id) AS has_return
    FROM issued_status l LEFT JOIN repairs USING (issued_id)
    GROUP BY issued_id, issued_date, issued_member_id, issued_emp_id, issued_book_isbn
),
loans AS (
    SELECT *, if(member IS NULL OR book IS NULL OR issued_date IS NULL, issued_id,
                 first_value(issued_id) OVER (PARTITION BY member, book, issued_date
                                              ORDER BY NOT has_return, issued_id)) AS kept_id
    FROM repaired
),
kept AS (FROM loans WHERE issued_id = kept_id),
returns AS (
    SELECT return_id, issued_id, coalesce(kept_id, issued_id) AS loan
    FROM return_status LEFT JOIN loans USING (issued_id)
),
damaged AS (
    SELECT coalesce(kept_id, issued_id) FROM damage_reports LEFT JOIN loans USING (issued_id)
),
staff AS (FROM employees WHERE branch_id IS NULL OR branch_id IN (SELECT branch_id FROM branch)),
sound AS (
    FROM kept
    WHERE (member IS NULL OR member IN (SELECT member_id FROM members))
      AND (emp IS NULL OR emp IN (SELECT emp_id FROM staff))
      AND (book IS NULL OR book IN (SELECT isbn FROM books))
)
SELECT DISTINCT 'issued_status' AS table_name, issued_id AS key_value, 'repaired' AS action
FROM repairs
UNION ALL SELECT 'issued_status', issued_id, 'merged' FROM loans WHERE issued_id <> kept_id
UNION ALL SELECT 'return_status', return_id, 'repointed' FROM returns WHERE issued_id <> loan
UNION ALL SELECT 'return_status', return_id, 'damaged' FROM returns WHERE loan IN (FROM damaged)
UNION ALL SELECT 'books', isbn, 'reflagged' FROM books JOIN kept ON book = isbn
          GROUP BY isbn, status HAVING status IS DISTINCT FROM if(bool_and(has_return), 'yes', 'no')
UNION ALL SELECT 'employees', emp_id, 'quarantined' FROM employees ANTI JOIN staff USING (emp_id)
UNION ALL SELECT 'issued_status', issued_id, 'quarantined'
          FROM kept ANTI JOIN sound USING (issued_id)
UNION ALL SELECT 'return_status', return_id, 'quarantined' FROM returns
          WHERE loan IS NOT NULL AND loan NOT IN (SELECT issued_id FROM sound)
