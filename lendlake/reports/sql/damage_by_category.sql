WITH returned AS (
    SELECT category, return_date - issued_date > 30 AS late,
           EXISTS (SELECT 1 FROM damage_reports d WHERE d.issued_id = l.issued_id) AS damaged
    FROM {{reports/loan_returns}} l JOIN books ON isbn = issued_book_isbn
    WHERE return_count > 0
)
SELECT category, late, count(*) AS returned_loans, count(*) FILTER (damaged) AS damaged_loans,
       count(*) FILTER (damaged) / count(*) AS damage_rate
FROM returned
GROUP BY category, late
