SELECT m.member_id, m.member_name,
       if(c.seq IS NULL, m.member_address, c.member_address) AS member_address,
       m.reg_date, c.changed_at, c.seq
FROM members m LEFT JOIN address_changes c ON c.member_id = m.member_id
QUALIFY row_number() OVER (PARTITION BY m.member_id ORDER BY c.changed_at DESC, c.seq DESC) = 1
