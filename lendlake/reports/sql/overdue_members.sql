SELECT issued_member_id, member_name, issued_book_name, issued_date, age AS days_overdue
FROM {{reports/overdue_loans}} JOIN members ON member_id = issued_member_id
