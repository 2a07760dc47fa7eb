-- The tables of both warehouses with their columns and their size in megabytes.
WITH listed AS (
    SELECT
        'right' AS side, table_catalog, table_schema, table_name, size_bytes,
        [table_catalog, table_schema, table_name] AS names
    FROM right_tables
    UNION ALL
    SELECT 'left', NULL, schema_name, object_name, NULL, [schema_name, object_name]
    FROM left_objects
    WHERE upper(trim(object_type, ' ')) IN ('U', 'V')
)
SELECT
    side, table_catalog, table_schema, table_name, column_count, column_list,
    (
        sign(size_bytes) * ((abs(size_bytes::HUGEINT) * 1000 + 524288) // 1048576)::BIGINT * 0.001
    )::DECIMAL(20, 3) AS size_mb
FROM listed
LEFT JOIN {{column_lists}} ON place = list_transform(names, lambda part: lower(rtrim(part, ' ')))
