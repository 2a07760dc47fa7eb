-- The left tables and views outside the system schemas that no right table is matched to.
SELECT object_id, schema_name, object_name, type_desc, row_count, modify_date
FROM {{clean_table_list}}
WHERE lower(rtrim(schema_name, ' ')) NOT IN ('information_schema', 'sys')
    AND NOT EXISTS (FROM {{compare_catalogs_by_name}} WHERE left_object_id = object_id)
