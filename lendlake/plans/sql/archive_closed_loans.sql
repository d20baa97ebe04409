WITH closed AS (
    SELECT issued_id FROM issued_status JOIN return_status USING (issued_id)
    GROUP BY issued_id
    HAVING count(*) = count(*) FILTER (return_date < DATE '2023-11-15')
),
dated AS (
    SELECT 'issued_status' AS table_name, issued_id, issued_date AS day FROM issued_status
    UNION ALL
    SELECT 'return_status', issued_id, return_date FROM return_status
)
SELECT table_name, if(issued_id IN (SELECT issued_id FROM closed), 'archive', 'live') AS place,
       CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS row_count
FROM dated
GROUP BY 1, 2, 3
