SELECT * FROM books WHERE NOT EXISTS (SELECT 1 FROM issued_status WHERE issued_book_isbn = isbn)
