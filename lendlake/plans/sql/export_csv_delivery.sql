SELECT table_name, fields[1] AS key_value,
       array_to_string([coalesce('"' || replace(f, '"', '""') || '"', 'NULL') FOR f IN fields], ',')
           AS record,
       list_has_any(fields, ['', 'NULL']) AS reads_as_null
FROM {{plans/base_rows}}
