-- Every cell of the base tables as text. A column without cells has one row that is not a cell.
WITH cells AS (
    SELECT 'branch' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM branch)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'employees', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM employees)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'members', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM members)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'books', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM books)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'issued_status', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM issued_status)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'return_status', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM return_status)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT table_name, column_name, data_type, value, cells.table_name IS NOT NULL AS is_cell
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('branch', 'employees', 'members', 'books', 'issued_status', 'return_status')
