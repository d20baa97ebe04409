WITH cohorts AS (
    SELECT member_id, reg_date, CAST(date_trunc('month', reg_date) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', reg_date)) AS cohort_size
    FROM members
)
SELECT cohort_month, date_diff('month', reg_date, issued_date) AS months_since, cohort_size,
       count(DISTINCT member_id) AS active_members,
       count(DISTINCT member_id) / cohort_size AS retention
FROM cohorts JOIN issued_status ON issued_member_id = member_id
WHERE date_diff('month', reg_date, issued_date) >= 0
GROUP BY 1, 2, 3
