WITH cells AS (
    SELECT *, (if(data_type LIKE 'DECIMAL%', TRY_CAST(value AS DECIMAL(10, 2)), 0), value) AS rank
    FROM {{quality/table_cells}}
)
SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count,
       count(*) FILTER (is_cell AND value IS NULL) AS null_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value)) FILTER (data_type = 'VARCHAR') AS max_length,
       arg_min(value, rank) FILTER (value IS NOT NULL) AS min_value,
       arg_max(value, rank) FILTER (value IS NOT NULL) AS max_value
FROM cells
GROUP BY table_name, column_name
