-- Each record of the delivered base tables, with its fields as a list and whether it is malformed.
WITH layouts(table_name, width, date_at, amount_at) AS (
    VALUES ('branch', 4, NULL, NULL), ('employees', 5, NULL, 4), ('members', 4, 4, NULL),
           ('books', 7, NULL, 4), ('issued_status', 6, 4, NULL), ('return_status', 5, 4, NULL)
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM import_lines JOIN layouts USING (table_name)
    WHERE line_no <> 1 AND line <> ''
),
unquoted AS (
    SELECT *, [
        nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'NULL') FOR f IN raw
    ] AS fields
    FROM split
)
SELECT table_name, file_name, line_no, fields,
       len(raw) <> width
       OR array_to_string(raw, ',') <> line
       OR fields[date_at] IS NOT NULL AND NOT (
           regexp_full_match(fields[date_at], '\d{4}-\d\d-\d\d')
           AND coalesce(TRY_CAST(fields[date_at] AS DATE) >= DATE '0001-01-01', false))
       OR fields[amount_at] IS NOT NULL AND NOT (
           regexp_full_match(fields[amount_at], '[+-]?(\d+(\.\d{0,2}0*)?|\.\d{1,2}0*)')
           AND TRY_CAST(fields[amount_at] AS DECIMAL(10, 2)) IS NOT NULL) AS malformed
FROM unquoted
