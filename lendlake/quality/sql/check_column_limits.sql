WITH limits(table_name, column_name, place) AS (
    VALUES ('branch', 'branch_id', 1), ('employees', 'emp_id', 1), ('members', 'member_id', 1),
           ('books', 'isbn', 1), ('issued_status', 'issued_id', 1),
           ('return_status', 'return_id', 1), ('return_status', 'return_book_name', 3),
           ('return_status', 'return_book_isbn', 5)
)
SELECT table_name, column_name, fields[1] AS key_value,
       if(fields[place] IS NULL, 'missing', 'too_long') AS violation,
       length(fields[place]) AS value_length
FROM {{sources/delivered_records}} JOIN limits USING (table_name)
WHERE NOT malformed AND (length(fields[place]) > 50 OR place = 1 AND fields[1] IS NULL)
