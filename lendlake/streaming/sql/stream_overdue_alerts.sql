SELECT issued_id, issued_member_id, issued_date + 30 AS due_date
FROM issued_status l
WHERE issued_date + 30 < DATE '2024-11-15' AND NOT EXISTS (
    SELECT 1 FROM return_status r
    WHERE r.issued_id = l.issued_id AND return_date <= issued_date + 30
)
