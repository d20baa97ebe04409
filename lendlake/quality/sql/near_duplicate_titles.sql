-- levenshtein counts bytes here, so each pair's characters are first mapped to single bytes.
WITH titles AS (
    SELECT author, book_title, count(*) AS copies,
           regexp_extract_all(
               regexp_replace(trim(lower(book_title), ' '), ' +', ' ', 'g'), '(?s).') AS letters
    FROM books
    WHERE author IS NOT NULL AND book_title IS NOT NULL
    GROUP BY author, book_title
),
pairs AS (
    SELECT author, a.book_title AS title_a, b.book_title AS title_b, a.copies AS copies_a,
           b.copies AS copies_b, a.letters AS x, b.letters AS y,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM titles a JOIN titles b USING (author)
    WHERE a.book_title < b.book_title AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT author, title_a, title_b,
       levenshtein(coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''), ''),
                   coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''), ''))
           AS distance,
       copies_a, copies_b
FROM pairs
WHERE distance <= 2
