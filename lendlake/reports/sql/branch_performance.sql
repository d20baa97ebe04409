WITH entries AS (
    SELECT branch_id, rental_price, return_id IS NOT NULL AS came_back
    FROM {{reports/branch_loans}}
    JOIN books ON isbn = issued_book_isbn
    LEFT JOIN return_status USING (issued_id)
)
SELECT branch_id, count(*) AS number_of_books_issued,
       count(*) FILTER (came_back) AS number_of_book_returned,
       CAST(sum(rental_price) AS DECIMAL(20, 2)) AS total_revenue
FROM entries
GROUP BY branch_id
