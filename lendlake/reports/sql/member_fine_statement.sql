SELECT l.issued_member_id, count(age) AS overdue_books,
       CAST(0.50 * sum(age - 30) AS DECIMAL(20, 2)) AS total_fine, count(*) AS books_issued
FROM issued_status l LEFT JOIN {{reports/overdue_loans}} overdue USING (issued_id)
GROUP BY ALL
HAVING overdue_books > 0
