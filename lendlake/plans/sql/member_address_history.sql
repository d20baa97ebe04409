WITH entries AS (
    SELECT member_id, member_address, CAST(NULL AS TIMESTAMP) AS valid_from FROM members
    UNION ALL
    SELECT member_id, member_address, changed_at
    FROM address_changes SEMI JOIN members USING (member_id)
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY seq DESC) = 1
),
versions AS (
    SELECT * FROM entries
    QUALIFY valid_from IS NULL OR member_address IS DISTINCT FROM
        lag(member_address) OVER (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
)
SELECT member_id, row_number() OVER in_order AS version, member_address, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
