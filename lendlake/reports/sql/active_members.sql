SELECT member_id, member_name
FROM members
WHERE EXISTS (
    SELECT 1 FROM issued_status
    WHERE issued_member_id = member_id AND date_diff('month', issued_date, DATE '2024-11-15') <= 7
)
