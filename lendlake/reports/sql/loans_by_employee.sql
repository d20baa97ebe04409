SELECT issued_id, issued_member_id, issued_book_name, issued_date, issued_book_isbn, issued_emp_id
FROM issued_status
WHERE issued_emp_id = 'E101'
