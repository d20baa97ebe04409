SELECT * REPLACE (coalesce(category, 'Uncategorised') AS category) FROM books
