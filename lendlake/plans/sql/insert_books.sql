SELECT * FROM books
UNION ALL
SELECT isbn, book_title, category, rental_price, status, author, publisher
FROM book_changes ANTI JOIN books USING (isbn)
WHERE op = 'insert' AND length(isbn) <= 50
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY seq) = 1
