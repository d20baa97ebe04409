-- Each return call once, and whether it is faulty.
SELECT *, coalesce(
    return_id IS NULL
    OR return_id IN (SELECT return_id FROM return_status)
    OR seq > min(seq) OVER (PARTITION BY return_id)
    OR length(return_id) > 50 OR length(issued_id) > 50 OR length(book_quality) > 15,
    false) AS faulty
FROM (SELECT DISTINCT * FROM return_requests)
