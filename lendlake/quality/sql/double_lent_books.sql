WITH loans AS (
    SELECT * FROM {{reports/loan_returns}} JOIN books ON isbn = issued_book_isbn
    WHERE issued_date IS NOT NULL
)
SELECT l.issued_id, l.isbn, l.issued_date, count(*) AS still_out
FROM loans l JOIN loans earlier ON earlier.isbn = l.isbn
WHERE (earlier.issued_date, earlier.issued_id) < (l.issued_date, l.issued_id)
  AND (earlier.return_count = 0 OR earlier.return_date > l.issued_date)
GROUP BY ALL
