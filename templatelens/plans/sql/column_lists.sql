-- The columns of each table. Its place is the list of its folded names: two on the left, three on
-- the right.
SELECT
    list_transform(names, lambda part: lower(rtrim(part, ' '))) AS place,
    count(*) AS column_count,
    string_agg(column_name, ', ' ORDER BY lower(rtrim(column_name, ' ')), column_name)
        AS column_list
FROM (
    SELECT [table_schema, table_name] AS names, column_name FROM left_columns
    UNION ALL
    SELECT [table_catalog, table_schema, table_name], column_name FROM right_columns
)
GROUP BY 1
