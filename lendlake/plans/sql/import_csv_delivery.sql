SELECT table_name, count(verdict) AS records,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'conflicting') AS conflicting,
       count(*) FILTER (verdict = 'repeated') AS repeated,
       count(*) FILTER (verdict = 'loaded') AS loaded
FROM (
    VALUES ('branch'), ('employees'), ('members'), ('books'), ('issued_status'), ('return_status')
) base(table_name)
LEFT JOIN {{plans/judged_records}} USING (table_name)
GROUP BY table_name
