-- The daily totals of the exported profiles, once all lines have arrived.
SELECT
    side, table_catalog, table_schema, table_name, column_name, column_value::DATE AS value_day,
    count(*) AS profile_rows, sum(row_count)::BIGINT AS row_count
FROM {{import_profile_exports}}
GROUP BY ALL
