SELECT * EXCLUDE (return_count, return_date)
FROM {{reports/loan_returns}}
WHERE issued_id <> 'IS101' OR return_count > 0
