SELECT issued_id, 'undated' AS finding FROM issued_status WHERE issued_date IS NULL
UNION
SELECT issued_id, 'future_issue' FROM issued_status WHERE issued_date > DATE '2024-11-15'
UNION
SELECT issued_id, 'before_registration'
FROM issued_status JOIN members ON member_id = issued_member_id WHERE issued_date < reg_date
UNION
SELECT issued_id, 'title_mismatch'
FROM issued_status JOIN books ON isbn = issued_book_isbn WHERE issued_book_name <> book_title
UNION
SELECT issued_id, 'returned_before_issue'
FROM issued_status JOIN return_status USING (issued_id) WHERE return_date < issued_date
UNION
SELECT issued_id, 'several_returns' FROM {{reports/loan_returns}} WHERE return_count > 1
