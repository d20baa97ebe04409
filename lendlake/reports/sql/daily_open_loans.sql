WITH calendar AS (
    SELECT branch_id, CAST(moment AS DATE) AS day
    FROM branch, generate_series(DATE '2022-01-01', DATE '2024-11-15', INTERVAL 1 DAY) days(moment)
),
loans AS (
    SELECT branch_id, issued_date, return_date FROM {{reports/branch_loans}}
    WHERE issued_date IS NOT NULL AND (return_count = 0 OR return_date >= issued_date)
),
states AS (
    SELECT *, issued_date <= day AND coalesce(return_date > day, true) AS is_out
    FROM calendar LEFT JOIN loans USING (branch_id)
)
SELECT branch_id, day,
       count(*) FILTER (issued_date = day) AS issued,
       count(*) FILTER (return_date = day) AS returned,
       count(*) FILTER (is_out) AS open_loans,
       count(*) FILTER (is_out AND day - issued_date > 30) AS overdue_loans
FROM states
GROUP BY branch_id, day
