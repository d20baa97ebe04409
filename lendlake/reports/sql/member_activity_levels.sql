WITH RECURSIVE counted AS (
    SELECT issued_member_id AS member_id, issued_date, rental_price
    FROM issued_status LEFT JOIN books ON isbn = issued_book_isbn
    WHERE issued_date <= DATE '2024-11-15'
),
months AS (SELECT DISTINCT member_id, date_trunc('month', issued_date) AS month FROM counted),
streaks AS (
    SELECT member_id, month, CAST(1 AS BIGINT) AS streak FROM months
    UNION ALL
    SELECT m.member_id, m.month, streak + 1
    FROM streaks s JOIN months m
      ON m.member_id = s.member_id AND m.month = s.month + INTERVAL 1 MONTH
),
figures AS (
    SELECT member_id, count(issued_date) AS loans, max(issued_date) AS last_issued_date,
           CAST(coalesce(sum(rental_price), 0) AS DECIMAL(20, 2)) AS spend
    FROM members LEFT JOIN counted USING (member_id)
    GROUP BY member_id
)
SELECT f.*,
       coalesce((SELECT max(streak) FROM streaks s WHERE s.member_id = f.member_id), 0)
           AS longest_streak,
       CASE WHEN loans = 0 THEN 'never'
            WHEN date_diff('month', last_issued_date, DATE '2024-11-15') <= 7 THEN 'active'
            ELSE 'lapsed' END AS level,
       (rank() OVER (ORDER BY loans) - 1) / count(*) OVER () AS loan_percentile
FROM figures f
