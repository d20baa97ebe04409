WITH watched AS (
    SELECT category, least(return_date, DATE '2024-11-15') - issued_date AS duration,
           return_date <= DATE '2024-11-15' AS returned
    FROM {{reports/loan_returns}} JOIN books ON isbn = issued_book_isbn
    WHERE issued_date <= DATE '2024-11-15' AND (return_count = 0 OR return_date >= issued_date)
),
days AS (
    SELECT category, days, count(*) FILTER (duration > days) AS watched_loans,
           1 - count(*) FILTER (duration = days AND returned)
               / greatest(count(*) FILTER (duration >= days), 1) AS stays_out
    FROM watched, range(366) numbers(days)
    GROUP BY category, days
)
SELECT category, days, watched_loans,
       product(stays_out) OVER (PARTITION BY category ORDER BY days) AS share_still_out
FROM days
QUALIFY days IN (7, 14, 21, 30, 45, 60, 90, 180, 365)
