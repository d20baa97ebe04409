SELECT issued_book_name AS books_not_yet_returned
FROM {{reports/loan_returns}}
WHERE return_count = 0
