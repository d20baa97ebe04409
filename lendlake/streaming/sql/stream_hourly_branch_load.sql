SELECT branch_id, date_trunc('hour', requested_at) AS hour_start, count(DISTINCT seq) AS calls,
       count(DISTINCT issued_emp_id) AS staff
FROM issue_requests LEFT JOIN employees ON emp_id = issued_emp_id
GROUP BY ALL
