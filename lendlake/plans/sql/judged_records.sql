-- Each delivered record with the first verdict that fits it.
WITH checked AS (
    SELECT *, CASE WHEN malformed THEN 'malformed'
                   WHEN fields[1] IS NULL OR length(fields[1]) > 50 THEN 'bad_value'
                   WHEN table_name = 'return_status'
                        AND (length(fields[3]) > 50 OR length(fields[5]) > 50) THEN 'bad_value'
              END AS fault,
           [if(i = 4 AND table_name IN ('books', 'employees'),
               CAST(TRY_CAST(f AS DECIMAL(10, 2)) AS VARCHAR), f) FOR f, i IN fields] AS typed
    FROM {{sources/delivered_records}}
)
SELECT table_name, fields, typed,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT typed) OVER same_key > 1 THEN 'conflicting'
            WHEN row_number() OVER same_key > 1 THEN 'repeated'
            ELSE 'loaded' END AS verdict
FROM checked
WINDOW same_key AS (PARTITION BY table_name, fault, fields[1])
