WITH counted AS (
    SELECT isbn, status AS old_status, count(*) FILTER (return_count = 0) AS open_loans,
           CASE WHEN open_loans > 0 THEN 'no' WHEN count(issued_id) > 0 THEN 'yes' ELSE status END
               AS new_status
    FROM books LEFT JOIN {{reports/loan_returns}} ON issued_book_isbn = isbn
    GROUP BY isbn, status
)
SELECT isbn, old_status, new_status, open_loans, old_status IS DISTINCT FROM new_status AS changed
FROM counted
