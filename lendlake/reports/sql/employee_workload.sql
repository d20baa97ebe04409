WITH days AS (
    SELECT issued_emp_id AS emp_id, count(*) AS loans
    FROM issued_status WHERE issued_date IS NOT NULL GROUP BY issued_emp_id, issued_date
),
staff AS (
    SELECT emp_id, branch_id,
           (SELECT count(*) FROM issued_status WHERE issued_emp_id = e.emp_id) AS loans,
           (SELECT count(*) FROM days d WHERE d.emp_id = e.emp_id) AS active_days,
           coalesce((SELECT max(d.loans) FROM days d WHERE d.emp_id = e.emp_id), 0)
               AS busiest_day_loans
    FROM employees e
)
SELECT *, loans / nullif(sum(loans) OVER (PARTITION BY branch_id), 0) AS branch_share,
       rank() OVER (PARTITION BY branch_id ORDER BY loans DESC) AS branch_rank
FROM staff
