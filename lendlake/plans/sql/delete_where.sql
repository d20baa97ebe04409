SELECT * FROM return_status WHERE issued_id IS NOT NULL
