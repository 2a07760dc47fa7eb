-- For every matched pair whose left table is counted, its best, common, date and all columns.
WITH described AS (
    SELECT
        lower(rtrim(table_schema, ' ')) AS schema_key,
        lower(rtrim(table_name, ' ')) AS table_key,
        column_name,
        column_name || ' ' || l.data_type AS entry,
        [lower(rtrim(column_name, ' ')), column_name, lower(rtrim(l.data_type, ' ')), l.data_type]
            AS place,
        lower(rtrim(l.data_type, ' ')) IN ('date', 'datetime', 'datetime2') AS is_date,
        is_best
    FROM left_columns l
    LEFT JOIN {{common_date_columns}} USING (table_schema, table_name, column_name)
), per_table AS (
    SELECT
        schema_key, table_key,
        any_value(column_name) FILTER (is_best) AS best_date_column,
        nullif(count(is_best), 0) AS common_count,
        count(*) FILTER (is_date) AS date_count,
        count(*) AS all_count,
        string_agg(entry, ', ' ORDER BY place) FILTER (is_best IS NOT NULL) AS common_columns,
        string_agg(entry, ', ' ORDER BY place) FILTER (is_date) AS date_columns,
        string_agg(entry, ', ' ORDER BY place) AS all_columns
    FROM described
    GROUP BY ALL
)
SELECT
    right_catalog, right_schema, table_name, left_object_id, left_schema,
    left_row_count, right_row_count, per_table.* EXCLUDE (schema_key, table_key)
FROM {{compare_catalogs_by_name}}
LEFT JOIN per_table
    ON schema_key = lower(rtrim(left_schema, ' ')) AND table_key = lower(rtrim(table_name, ' '))
WHERE left_row_count IS NOT NULL
