SELECT table_name, fields[1] AS key_value, count(*) AS row_count
FROM {{sources/delivered_records}}
WHERE NOT malformed
GROUP BY 1, 2
HAVING count(*) > 1 OR key_value IS NULL
