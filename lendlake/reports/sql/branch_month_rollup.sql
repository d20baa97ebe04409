WITH dated AS (
    SELECT *, CAST(date_trunc('month', issued_date) AS DATE) AS month
    FROM {{reports/branch_loans}} LEFT JOIN books ON isbn = issued_book_isbn
    WHERE issued_date IS NOT NULL
)
SELECT CASE WHEN branch_id IS NOT NULL AND month IS NOT NULL THEN 'branch_month'
            WHEN branch_id IS NOT NULL THEN 'branch'
            WHEN month IS NOT NULL THEN 'month'
            ELSE 'total' END AS level,
       branch_id, month, count(*) AS loans, count(*) FILTER (return_count > 0) AS returned_loans,
       count(DISTINCT issued_member_id) AS borrowers,
       CAST(coalesce(sum(rental_price), 0) AS DECIMAL(20, 2)) AS revenue
FROM dated
GROUP BY CUBE (branch_id, month)
HAVING count(*) > 0
