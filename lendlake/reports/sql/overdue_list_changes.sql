WITH lists AS (
    SELECT issued_id, issued_member_id, issued_date, day
    FROM issued_status l, (VALUES (DATE '2024-10-15'), (DATE '2024-11-15')) days(day)
    WHERE day - issued_date > 30 AND NOT EXISTS (
        SELECT 1 FROM return_status r
        WHERE r.issued_id = l.issued_id AND coalesce(return_date, day) <= day
    )
)
SELECT issued_id, issued_member_id, issued_date,
       if(max(day) = DATE '2024-11-15', 'new', 'cleared') AS change
FROM lists
GROUP BY ALL
HAVING count(*) = 1
