SELECT issued_member_id, issued_book_name, issued_date, age AS days_overdue
FROM {{reports/overdue_loans}}
