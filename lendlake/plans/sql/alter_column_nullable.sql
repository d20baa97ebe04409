SELECT 'issued_book_name' AS column_name, issued_id AS key_value, 'too_long' AS violation,
       length(issued_book_name) AS value_length
FROM issued_status
WHERE length(issued_book_name) > 100
