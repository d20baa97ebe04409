SELECT issued_emp_id, count(*) AS number_of_books_issued
FROM issued_status
GROUP BY ALL
HAVING number_of_books_issued > 1
