-- The row counts per value of every column that a pair of matched tables names.
WITH targets AS (
    SELECT
        side,
        lower(rtrim(in_catalog, ' ')) AS table_catalog,
        lower(rtrim(in_schema, ' ')) AS table_schema,
        lower(rtrim(table_name, ' ')) AS table_name,
        lower(rtrim(column_name, ' ')) AS column_name,
        bool_or(is_best) AS is_best
    FROM {{date_column_pairs}},
        (VALUES ('left', NULL, left_schema), ('right', right_catalog, right_schema))
        AS sides (side, in_catalog, in_schema)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT t.* EXCLUDE (is_best), column_value, is_best, count(*) AS row_count
FROM targets t
JOIN {{stored_dates}} d
    ON d.side = t.side AND d.table_catalog IS NOT DISTINCT FROM t.table_catalog
    AND d.table_schema = t.table_schema AND d.table_name = t.table_name
    AND d.column_name = t.column_name
GROUP BY ALL
