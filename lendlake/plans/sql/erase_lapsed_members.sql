SELECT member_id,
       (SELECT count(*) FROM issued_status WHERE issued_member_id = m.member_id) AS loans_unlinked,
       (SELECT count(*) FROM address_changes c WHERE c.member_id = m.member_id) AS changes_deleted
FROM members m
WHERE reg_date < DATE '2022-11-15'
  AND NOT EXISTS (FROM issue_requests WHERE issued_member_id = m.member_id)
  AND NOT EXISTS (
      FROM {{reports/loan_returns}}
      WHERE issued_member_id = m.member_id
        AND (issued_date IS NULL OR issued_date >= DATE '2022-11-15' OR return_count = 0))
