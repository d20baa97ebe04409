SELECT seq, return_id AS request_id,
       CASE WHEN faulty THEN 'invalid' WHEN l.issued_id IS NULL THEN 'unknown_loan'
            ELSE 'returned' END AS outcome,
       if(outcome = 'returned', CAST(requested_at AS DATE), NULL) AS return_date,
       issued_book_name AS book_name,
       if(isbn IS NULL, NULL, 'yes') AS book_status,
       concat_ws(': ',
           CASE outcome WHEN 'returned' THEN 'Back on the shelf'
                        WHEN 'unknown_loan' THEN 'No such loan'
                        ELSE 'Request refused as faulty' END,
           issued_book_name) AS message
FROM {{plans/return_calls}} c
LEFT JOIN issued_status l ON l.issued_id = if(faulty, NULL, c.issued_id)
LEFT JOIN books ON isbn = issued_book_isbn
