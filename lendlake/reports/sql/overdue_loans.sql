-- The loans without a return that are over 30 days old, with their age.
SELECT *, DATE '2024-11-15' - issued_date AS age
FROM {{reports/loan_returns}}
WHERE return_count = 0 AND DATE '2024-11-15' - issued_date > 30
