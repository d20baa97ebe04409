SELECT return_id, r.issued_id,
       coalesce(r.return_book_name, if(length(issued_book_name) <= 50, issued_book_name, NULL))
           AS return_book_name,
       return_date,
       coalesce(r.return_book_isbn, if(length(issued_book_isbn) <= 50, issued_book_isbn, NULL))
           AS return_book_isbn,
       coalesce(r.return_book_name IS NULL AND length(issued_book_name) > 50
                OR r.return_book_isbn IS NULL AND length(issued_book_isbn) > 50, false) AS too_long
FROM return_status r LEFT JOIN issued_status l ON l.issued_id = r.issued_id
