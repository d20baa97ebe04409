WITH accepted AS (
    SELECT fields[1] AS member_id, fields[2] AS member_name, fields[3] AS member_address,
           TRY_CAST(fields[4] AS DATE) AS reg_date
    FROM {{plans/judged_records}}
    WHERE table_name = 'members' AND verdict = 'loaded'
)
SELECT a.*,
       CASE WHEN m.member_id IS NULL THEN 'inserted'
            WHEN (a.member_name, a.member_address, a.reg_date)
                 IS DISTINCT FROM (m.member_name, m.member_address, m.reg_date) THEN 'updated'
            ELSE 'confirmed' END AS action
FROM accepted a LEFT JOIN members m ON m.member_id = a.member_id
UNION ALL
SELECT *, 'untouched' FROM members ANTI JOIN accepted USING (member_id)
