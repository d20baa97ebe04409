SELECT branch_id,
       row_number() OVER (PARTITION BY branch_id ORDER BY count(*) DESC, book_title) AS place,
       book_title, count(*) AS loans
FROM {{reports/branch_loans}} JOIN books ON isbn = issued_book_isbn
WHERE book_title IS NOT NULL
GROUP BY branch_id, book_title
QUALIFY place <= 10
