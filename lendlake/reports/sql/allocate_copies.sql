WITH counted AS (
    SELECT book_title, branch_id, count(*) AS loans
    FROM {{reports/branch_loans}} JOIN books ON isbn = issued_book_isbn
    WHERE book_title IS NOT NULL AND issued_date BETWEEN DATE '2024-04-01' AND DATE '2024-11-15'
    GROUP BY ALL
),
shares AS (
    SELECT *, (SELECT count(*) FROM books b WHERE b.book_title = c.book_title) AS copies,
           sum(loans) OVER (PARTITION BY book_title) AS demand
    FROM counted c
),
turns AS (
    SELECT *, copies * loans // demand AS quota,
           row_number() OVER (
               PARTITION BY book_title ORDER BY copies * loans % demand DESC, loans DESC, branch_id
           ) AS turn
    FROM shares
)
SELECT book_title, branch_id, loans,
       CAST(quota + if(turn <= copies - sum(quota) OVER (PARTITION BY book_title), 1, 0) AS BIGINT)
           AS allocated
FROM turns
