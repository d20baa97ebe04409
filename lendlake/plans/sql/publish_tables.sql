SELECT table_name, count(*) FILTER (is_cell) // count(DISTINCT column_name) AS row_count,
       count(DISTINCT column_name) AS column_count,
       count(*) FILTER (is_cell AND value IS NULL) AS null_cells,
       CAST(coalesce(sum(length(value)) FILTER (data_type = 'VARCHAR'), 0) AS BIGINT) AS text_chars
FROM {{quality/table_cells}}
GROUP BY table_name
