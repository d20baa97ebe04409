WITH calls AS (
    SELECT c.*, status,
           min(seq) FILTER (status = 'yes' AND NOT faulty) OVER (PARTITION BY isbn) AS winner
    FROM {{plans/issue_calls}} c LEFT JOIN books ON isbn = issued_book_isbn
)
SELECT seq, issued_id AS request_id,
       CASE WHEN status IS DISTINCT FROM 'yes' OR seq > winner THEN 'unavailable'
            WHEN faulty THEN 'invalid' ELSE 'issued' END AS outcome,
       if(seq = winner, CAST(requested_at AS DATE), NULL) AS issued_date,
       if(winner IS NULL, status, 'no') AS book_status,
       concat_ws(': ',
           CASE outcome WHEN 'issued' THEN 'Loan recorded'
                        WHEN 'unavailable' THEN 'Not on the shelf'
                        ELSE 'Request refused as faulty' END,
           issued_book_isbn) AS message
FROM calls
