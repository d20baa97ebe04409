SELECT c.seq, c.requested_at, c.issued_book_isbn AS isbn,
       CASE WHEN e.op = 'delete' THEN 'withdrawn'
            WHEN e.op IS NOT NULL THEN 'change'
            WHEN b.isbn IS NOT NULL THEN 'catalogue'
            ELSE 'unknown' END AS price_source,
       CASE WHEN e.op = 'delete' THEN NULL
            WHEN e.op IS NOT NULL THEN e.rental_price
            ELSE b.rental_price END AS rental_price
FROM issue_requests c
LEFT JOIN books b ON b.isbn = c.issued_book_isbn
LEFT JOIN (SELECT * FROM book_changes WHERE op IN ('insert', 'update', 'delete')) e
       ON e.isbn = c.issued_book_isbn AND e.changed_at <= c.requested_at
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY e.changed_at DESC, e.seq DESC) = 1
