WITH RECURSIVE used AS (
    SELECT issued_book_name AS title,
           lead(issued_book_name)
               OVER (PARTITION BY issued_member_id ORDER BY issued_date, issued_id) AS next_title
    FROM issued_status
    WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL AND issued_book_name IS NOT NULL
),
links AS MATERIALIZED (
    SELECT title, next_title, count(*) / sum(count(*)) OVER (PARTITION BY title) AS share
    FROM used WHERE title <> next_title GROUP BY title, next_title
),
ranks(step, title, n, score) AS (
    SELECT 0, title, count(*) OVER (), 1 / count(*) OVER () FROM used GROUP BY title
    UNION ALL
    SELECT step + 1, r.title, n,
           0.15 / n + 0.85 * coalesce(received, 0)
           + 0.85 / n * sum(if(r.title IN (SELECT title FROM links), 0, score)) OVER ()
    FROM ranks r LEFT JOIN (
        SELECT next_title, sum(score * share) AS received
        FROM ranks JOIN links USING (title) GROUP BY next_title
    ) ON next_title = r.title
    WHERE step < 20
)
SELECT title, score FROM ranks WHERE step = 20
