SELECT branch_id,
       CAST(CASE WHEN age <= 60 THEN 31 WHEN age <= 90 THEN 61 WHEN age <= 180 THEN 91
                 WHEN age <= 365 THEN 181 ELSE 366 END AS BIGINT) AS age_from,
       count(*) AS loans, count(DISTINCT issued_member_id) AS borrowers,
       CAST(0.50 * sum(age - 30) AS DECIMAL(20, 2)) AS fines
FROM {{reports/overdue_loans}} LEFT JOIN employees ON emp_id = issued_emp_id
GROUP BY ALL
