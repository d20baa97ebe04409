WITH kept AS (
    SELECT issued_member_id, greatest(return_date - issued_date - 30, 0) AS beyond
    FROM {{reports/loan_returns}}
    WHERE return_date >= issued_date
)
SELECT issued_member_id, count(*) AS returned_loans, count(*) FILTER (beyond > 0) AS late_loans,
       CAST(sum(beyond) AS BIGINT) AS days_late,
       CAST(0.50 * sum(beyond) AS DECIMAL(20, 2)) AS total_fine
FROM kept
GROUP BY ALL
HAVING late_loans > 0
