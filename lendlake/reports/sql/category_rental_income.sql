SELECT category, CAST(prices * copies AS DECIMAL(38, 2)) AS total_rental_income
FROM (SELECT category, sum(rental_price) AS prices, count(*) AS copies FROM books GROUP BY ALL)
