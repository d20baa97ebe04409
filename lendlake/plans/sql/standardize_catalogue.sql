WITH cells AS (
    SELECT isbn, column_name, old_value,
           count(*) OVER (PARTITION BY column_name, old_value) AS uses
    FROM books UNPIVOT (old_value FOR column_name IN (category, author, publisher))
)
SELECT isbn, column_name, old_value,
       first_value(old_value) OVER (
           PARTITION BY column_name, regexp_replace(trim(lower(old_value), ' '), ' +', ' ', 'g')
           ORDER BY uses DESC, length(old_value), old_value
       ) AS new_value
FROM cells
QUALIFY old_value <> new_value
