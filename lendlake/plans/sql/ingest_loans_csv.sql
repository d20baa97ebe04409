SELECT fields[1] AS issued_id, fields[2] AS issued_member_id, fields[3] AS issued_book_name,
       TRY_CAST(fields[4] AS DATE) AS issued_date, fields[5] AS issued_book_isbn,
       fields[6] AS issued_emp_id
FROM {{sources/delivered_records}}
WHERE table_name = 'issued_status' AND NOT malformed
