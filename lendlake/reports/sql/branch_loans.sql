-- The loans whose employee works at a branch that exists.
SELECT l.*, e.branch_id
FROM {{reports/loan_returns}} l
JOIN employees e ON e.emp_id = l.issued_emp_id
WHERE e.branch_id IN (SELECT branch_id FROM branch)
