WITH monthly AS (
    SELECT category, CAST(date_trunc('month', issued_date) AS DATE) AS month,
           count(*) AS loans, count(DISTINCT issued_member_id) AS borrowers
    FROM issued_status JOIN books ON isbn = issued_book_isbn
    WHERE issued_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       m.loans / sum(m.loans) OVER (PARTITION BY m.month) AS month_share,
       coalesce(last_month.loans, 0) AS previous_month_loans,
       coalesce(last_year.loans, 0) AS previous_year_loans
FROM monthly m
LEFT JOIN monthly last_month
       ON last_month.category IS NOT DISTINCT FROM m.category
      AND last_month.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly last_year
       ON last_year.category IS NOT DISTINCT FROM m.category
      AND last_year.month = m.month - INTERVAL 12 MONTH
