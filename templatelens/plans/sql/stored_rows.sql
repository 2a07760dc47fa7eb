-- The rows of both warehouses under folded names.
SELECT * REPLACE (
    lower(rtrim(table_catalog, ' ')) AS table_catalog,
    lower(rtrim(table_schema, ' ')) AS table_schema,
    lower(rtrim(table_name, ' ')) AS table_name
)
FROM (
    SELECT 'left' AS side, * FROM left_rows
    UNION ALL BY NAME
    SELECT 'right' AS side, * FROM right_rows
)
