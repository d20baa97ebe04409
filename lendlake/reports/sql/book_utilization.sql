WITH loans AS (SELECT * FROM {{reports/loan_returns}} WHERE issued_date <= DATE '2024-11-14'),
period AS (SELECT DATE '2023-11-16' + CAST(n AS INTEGER) AS day FROM range(365) numbers(n)),
covered AS (
    SELECT issued_book_isbn AS isbn, count(DISTINCT day) AS days_out
    FROM loans JOIN period
      ON day >= issued_date AND day < if(return_count = 0, DATE '2024-11-15', return_date)
    GROUP BY ALL
),
lent AS (
    SELECT issued_book_isbn AS isbn, max(issued_date) AS last_issued_date,
           count(*) FILTER (issued_date >= DATE '2023-11-16') AS loans
    FROM loans GROUP BY ALL
)
SELECT isbn, coalesce(lent.loans, 0) AS loans, coalesce(covered.days_out, 0) AS days_out,
       coalesce(covered.days_out, 0) / 365 AS utilization, last_issued_date
FROM books LEFT JOIN lent USING (isbn) LEFT JOIN covered USING (isbn)
