WITH moments AS (
    SELECT issued_member_id, requested_at, count(DISTINCT seq) AS calls,
           requested_at > lag(requested_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM issue_requests
    WHERE issued_member_id IS NOT NULL
    GROUP BY issued_member_id, requested_at
    WINDOW in_order AS (PARTITION BY issued_member_id ORDER BY requested_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY issued_member_id ORDER BY requested_at) AS visit
    FROM moments
)
SELECT issued_member_id, min(requested_at) AS visit_start, max(requested_at) AS visit_end,
       CAST(sum(calls) AS BIGINT) AS calls
FROM numbered
GROUP BY issued_member_id, visit
