SELECT issued_id, issued_date, issued_member_id, issued_book_isbn, member_name, category,
       rental_price, branch_id, issued_date + 30 AS due_date, return_count, return_date,
       return_date - issued_date AS days_kept,
       CASE WHEN return_count > 0 THEN 'returned'
            WHEN issued_date + 30 < DATE '2024-11-15' THEN 'overdue'
            ELSE 'open' END AS state,
       EXISTS (SELECT 1 FROM damage_reports d WHERE d.issued_id = l.issued_id) AS damaged
FROM {{reports/loan_returns}} l
LEFT JOIN members ON member_id = issued_member_id
LEFT JOIN books ON isbn = issued_book_isbn
LEFT JOIN employees ON emp_id = issued_emp_id
