SELECT * FROM (
    SELECT 'fk_branch_id' AS constraint_name, emp_id AS child_key, branch_id AS missing_value
    FROM employees ANTI JOIN branch USING (branch_id)
    UNION ALL
    SELECT 'fk_issued_member_id', issued_id, issued_member_id
    FROM issued_status ANTI JOIN members ON member_id = issued_member_id
    UNION ALL
    SELECT 'fk_issued_emp_id', issued_id, issued_emp_id
    FROM issued_status ANTI JOIN employees ON emp_id = issued_emp_id
    UNION ALL
    SELECT 'fk_issued_book_isbn', issued_id, issued_book_isbn
    FROM issued_status ANTI JOIN books ON isbn = issued_book_isbn
    UNION ALL
    SELECT 'fk_issued_status', return_id, issued_id
    FROM return_status ANTI JOIN issued_status USING (issued_id)
)
WHERE missing_value IS NOT NULL
