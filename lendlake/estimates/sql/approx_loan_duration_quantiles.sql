SELECT category, count(*) AS loans,
       quantile_disc(return_date - issued_date, 0.5) AS p50,
       quantile_disc(return_date - issued_date, 0.9) AS p90,
       quantile_disc(return_date - issued_date, 0.99) AS p99
FROM {{reports/loan_returns}} JOIN books ON isbn = issued_book_isbn
WHERE return_date >= issued_date
GROUP BY category
