SELECT * REPLACE (
    CASE lower(trim(status, ' ')) WHEN 'yes' THEN 'yes' WHEN 'no' THEN 'no'
         ELSE status END AS status
)
FROM books
