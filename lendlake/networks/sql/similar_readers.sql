WITH reads AS (
    SELECT member_id, title, count(*) OVER (PARTITION BY member_id) AS titles
    FROM (
        SELECT DISTINCT member_id, issued_book_name AS title
        FROM issued_status JOIN members ON member_id = issued_member_id
        WHERE issued_book_name IS NOT NULL
    )
    QUALIFY titles >= 5
)
SELECT a.member_id AS member_a, b.member_id AS member_b, count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS similarity
FROM reads a JOIN reads b ON a.title = b.title AND a.member_id < b.member_id
GROUP BY a.member_id, b.member_id, a.titles, b.titles
HAVING similarity >= 0.5
