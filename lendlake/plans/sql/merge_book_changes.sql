WITH latest AS (
    SELECT * FROM book_changes
    WHERE op IN ('insert', 'update', 'delete') AND length(isbn) <= 50
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY changed_at DESC, seq DESC) = 1
)
SELECT *, 'untouched' AS action FROM books ANTI JOIN latest USING (isbn)
UNION ALL
SELECT * EXCLUDE (seq, changed_at, op), if(isbn IN (SELECT isbn FROM books), 'updated', 'inserted')
FROM latest WHERE op <> 'delete'
UNION ALL
SELECT *, 'delete_refused' FROM books
WHERE isbn IN (SELECT isbn FROM latest WHERE op = 'delete')
  AND isbn IN (SELECT issued_book_isbn FROM issued_status)
