SELECT issued_member_id, count(issued_book_name) AS number,
       CAST(0.50 * sum(age) AS DECIMAL(20, 2)) AS total_fine
FROM {{reports/overdue_loans}}
GROUP BY ALL
