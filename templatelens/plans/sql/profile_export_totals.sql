-- The totals and range of each exported column.
SELECT
    side, table_catalog, table_schema, table_name, column_name,
    count(*) AS profile_rows,
    sum(row_count)::BIGINT AS total_rows,
    coalesce(sum(row_count) FILTER (column_value IS NULL), 0)::BIGINT AS null_rows,
    min(column_value) AS min_value,
    max(column_value) AS max_value
FROM {{import_profile_exports}}
GROUP BY ALL
