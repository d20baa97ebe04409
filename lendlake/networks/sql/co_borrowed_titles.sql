WITH items AS (
    SELECT DISTINCT (issued_member_id, issued_emp_id, issued_date) AS basket,
           issued_book_name AS title
    FROM issued_status
    WHERE issued_member_id IS NOT NULL AND issued_emp_id IS NOT NULL AND issued_date IS NOT NULL
      AND issued_book_name IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY title) AS baskets FROM items)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS baskets, a.baskets AS baskets_a,
       b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.title < b.title
GROUP BY a.title, b.title, a.baskets, b.baskets
HAVING count(*) >= 3
