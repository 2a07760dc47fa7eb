-- The tables whose reported row count is not the exact one.
WITH reported AS (
    SELECT
        'right' AS side, table_catalog, table_schema, table_name, row_count AS reported_rows
    FROM right_tables
    WHERE lower(rtrim(table_type, ' ')) <> 'view'
    UNION ALL
    SELECT 'left', NULL, schema_name, object_name, row_count
    FROM {{object_row_counts}}
    WHERE upper(trim(object_type, ' ')) = 'U'
), counted AS (
    SELECT [side, table_catalog, table_schema, table_name] AS place, count(*) AS n
    FROM {{stored_rows}}
    GROUP BY 1
)
SELECT reported.*, coalesce(n, 0) AS exact_rows
FROM reported
LEFT JOIN counted ON place = list_transform(
    [side, table_catalog, table_schema, table_name], lambda part: lower(rtrim(part, ' '))
)
WHERE reported_rows IS DISTINCT FROM exact_rows
