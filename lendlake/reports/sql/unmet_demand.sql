SELECT book_title, count(DISTINCT isbn) AS copies,
       count(*) FILTER (outcome = 'issued') AS issued_calls,
       count(*) FILTER (outcome = 'unavailable') AS refused_calls,
       CAST(coalesce(sum(rental_price) FILTER (outcome = 'unavailable' AND NOT faulty), 0)
            AS DECIMAL(20, 2)) AS lost_revenue
FROM books
LEFT JOIN {{plans/replay_circulation}} USING (isbn)
LEFT JOIN {{plans/issue_calls}} USING (seq)
WHERE book_title IS NOT NULL
GROUP BY book_title
HAVING refused_calls > 0
