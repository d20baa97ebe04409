SELECT 'issued_member_id' AS column_name, issued_id AS key_value,
       if(issued_member_id IS NULL, 'missing', 'too_long') AS violation,
       length(issued_member_id) AS value_length
FROM issued_status
WHERE issued_member_id IS NULL OR length(issued_member_id) > 50
