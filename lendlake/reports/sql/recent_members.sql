SELECT member_id, member_name, member_address, reg_date
FROM members
WHERE DATE '2024-11-15' - reg_date <= 180
