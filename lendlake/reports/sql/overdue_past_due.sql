SELECT issued_member_id, member_name, issued_book_name, issued_date, age - 30 AS days_past_due
FROM {{reports/overdue_loans}} JOIN members ON member_id = issued_member_id
