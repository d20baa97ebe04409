SELECT issued_id,
       first_value(issued_id) OVER (alike ORDER BY return_count = 0, issued_id) AS kept_id,
       count(*) OVER alike AS group_size, return_count > 0 AS has_return
FROM {{reports/loan_returns}}
WHERE issued_member_id IS NOT NULL AND issued_book_isbn IS NOT NULL AND issued_date IS NOT NULL
WINDOW alike AS (PARTITION BY issued_member_id, issued_book_isbn, issued_date)
QUALIFY issued_id <> kept_id
