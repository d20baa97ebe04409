SELECT *
FROM (
    SELECT isbn, book_title,
           (SELECT count(*) FROM issued_status WHERE issued_book_isbn = isbn) AS issued_count
    FROM books
)
WHERE issued_count > 0
