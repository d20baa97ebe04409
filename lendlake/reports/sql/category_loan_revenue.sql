SELECT category, count(*) AS loan_count,
       CAST(sum(rental_price) AS DECIMAL(20, 2)) AS total_rental_income
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY category
