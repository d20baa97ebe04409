SELECT kind, CAST(requested_at AS DATE) AS day, count(*) AS calls, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM (
    SELECT 'issue' AS kind, seq, requested_at FROM issue_requests
    UNION SELECT 'return', seq, requested_at FROM return_requests
)
GROUP BY ALL
