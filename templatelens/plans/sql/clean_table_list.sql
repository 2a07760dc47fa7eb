-- The left tables and views; tables outside dbo are counted.
SELECT
    object_id, schema_name, object_name,
    trim(o.object_type, ' ') AS object_type,
    trim(type_desc, ' ') AS type_desc,
    CASE WHEN upper(trim(o.object_type, ' ')) = 'U' AND lower(rtrim(schema_name, ' ')) <> 'dbo'
    THEN (
        SELECT count(*) FROM left_rows r
        WHERE lower(rtrim(r.table_schema, ' ')) = lower(rtrim(o.schema_name, ' '))
            AND lower(rtrim(r.table_name, ' ')) = lower(rtrim(o.object_name, ' '))
    ) END AS row_count,
    create_date, modify_date
FROM left_objects o
WHERE upper(trim(o.object_type, ' ')) IN ('U', 'V')
