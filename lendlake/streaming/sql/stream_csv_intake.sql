SELECT file_name, count(*) FILTER (NOT r.malformed) AS accepted,
       count(*) FILTER (r.malformed) AS malformed,
       min(TRY_CAST(fields[4] AS DATE)) FILTER (NOT r.malformed) AS first_return_date,
       max(TRY_CAST(fields[4] AS DATE)) FILTER (NOT r.malformed) AS last_return_date
FROM {{sources/delivered_records}} r
WHERE table_name = 'return_status'
GROUP BY file_name
