WITH stored AS {{plans/base_rows}},
offered AS (
    SELECT o.table_name, typed AS f, typed = s.fields AS known
    FROM {{plans/judged_records}} o
    LEFT JOIN stored s ON s.table_name = o.table_name AND s.fields[1] = typed[1]
    WHERE verdict = 'loaded'
),
candidates AS (
    SELECT table_name, fields AS f, true AS old FROM stored
    UNION ALL SELECT table_name, f, false FROM offered WHERE known IS NULL
),
branches AS (FROM candidates WHERE table_name = 'branch'),
readers AS (FROM candidates WHERE table_name = 'members'),
copies AS (FROM candidates WHERE table_name = 'books'),
staff AS (
    FROM candidates
    WHERE table_name = 'employees' AND (old OR f[5] IS NULL OR f[5] IN (SELECT f[1] FROM branches))
),
loans AS (
    FROM candidates
    WHERE table_name = 'issued_status' AND (
        old OR (f[2] IS NULL OR f[2] IN (SELECT f[1] FROM readers))
           AND (f[5] IS NULL OR f[5] IN (SELECT f[1] FROM copies))
           AND (f[6] IS NULL OR f[6] IN (SELECT f[1] FROM staff)))
),
returns AS (
    FROM candidates
    WHERE table_name = 'return_status' AND (old OR f[2] IS NULL OR f[2] IN (SELECT f[1] FROM loans))
),
combined AS (
    FROM branches UNION ALL FROM staff UNION ALL FROM readers
    UNION ALL FROM copies UNION ALL FROM loans UNION ALL FROM returns
),
reports AS (
    SELECT 'book_issue_summary' AS table_name, count(*) AS row_count
    FROM copies WHERE f[1] IN (SELECT f[5] FROM loans)
    UNION ALL SELECT 'expensive_books', count(*) FROM copies
              WHERE TRY_CAST(f[4] AS DECIMAL(10, 2)) > 7
    UNION ALL SELECT 'branch_performance', count(DISTINCT b.f[1])
              FROM branches b JOIN staff s ON s.f[5] = b.f[1] JOIN loans l ON l.f[6] = s.f[1]
              JOIN copies c ON c.f[1] = l.f[5]
    UNION ALL SELECT 'active_members', count(*) FROM readers
              WHERE f[1] IN (SELECT f[2] FROM loans WHERE f[4] >= '2024-04-01')
    UNION ALL SELECT 'overdue_loan_details', count(*)
              FROM loans l ANTI JOIN returns r ON r.f[2] = l.f[1] WHERE f[4] < '2024-10-16'
)
SELECT name AS table_name,
       (SELECT count(*) FROM offered WHERE table_name = name AND offered.known) AS known,
       (SELECT count(*) FROM offered WHERE table_name = name AND NOT offered.known) AS clashing,
       (SELECT count(*) FROM candidates WHERE table_name = name)
           - (SELECT count(*) FROM combined WHERE table_name = name) AS orphaned,
       (SELECT count(*) FROM combined WHERE table_name = name AND NOT old) AS added,
       (SELECT count(*) FROM combined WHERE table_name = name) AS row_count
FROM unnest(['branch', 'employees', 'members', 'books', 'issued_status', 'return_status']) t(name)
UNION ALL BY NAME FROM reports
