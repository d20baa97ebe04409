SELECT * EXCLUDE (return_count, return_date)
FROM {{reports/loan_returns}}
WHERE issued_date IS NULL OR issued_date >= DATE '2022-11-15' OR return_count > 0
