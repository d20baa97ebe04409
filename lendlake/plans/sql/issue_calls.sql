-- Each issue call once, and whether it is faulty.
SELECT *, coalesce(
    issued_id IS NULL
    OR issued_id IN (SELECT issued_id FROM issued_status)
    OR seq > min(seq) OVER (PARTITION BY issued_id)
    OR greatest(length(issued_id), length(issued_member_id), length(issued_book_isbn),
                length(issued_emp_id)) > 50
    OR length(issued_book_name) > 100
    OR issued_member_id IS NOT NULL AND issued_member_id NOT IN (SELECT member_id FROM members)
    OR issued_emp_id IS NOT NULL AND issued_emp_id NOT IN (SELECT emp_id FROM employees),
    false) AS faulty
FROM (SELECT DISTINCT * FROM issue_requests)
