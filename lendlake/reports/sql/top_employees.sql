SELECT emp_name, branch_id, count(*) AS number_of_books_issued
FROM employees JOIN issued_status ON issued_emp_id = emp_id
GROUP BY ALL
ORDER BY number_of_books_issued DESC, emp_name NULLS FIRST, branch_id NULLS FIRST
LIMIT 6
