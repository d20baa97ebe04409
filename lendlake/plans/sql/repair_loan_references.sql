WITH keys AS (
    SELECT 'issued_member_id' AS column_name, member_id AS key FROM members
    UNION ALL SELECT 'issued_emp_id', emp_id FROM employees
    UNION ALL SELECT 'issued_book_isbn', isbn FROM books
)
SELECT child_key AS issued_id, column_name, missing_value AS old_value, min(key) AS new_value
FROM {{quality/check_foreign_keys}}
JOIN keys ON constraint_name = 'fk_' || column_name
         AND upper(translate(key, ' -', '')) = nullif(upper(translate(missing_value, ' -', '')), '')
GROUP BY ALL
HAVING count(*) = 1
