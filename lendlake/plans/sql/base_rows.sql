-- Every row of the base tables, with its values as a list of texts.
SELECT 'branch' AS table_name, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] AS fields FROM branch
UNION ALL SELECT 'employees', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM employees
UNION ALL SELECT 'members', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM members
UNION ALL SELECT 'books', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM books
UNION ALL SELECT 'issued_status', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM issued_status
UNION ALL SELECT 'return_status', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM return_status
