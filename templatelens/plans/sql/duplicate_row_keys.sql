-- The null and the repeated keys of every table.
SELECT
    side, table_catalog, table_schema, table_name, row_key,
    if(row_key IS NULL, 'null_key', 'duplicate_key') AS violation,
    count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM {{stored_rows}}
GROUP BY ALL
HAVING row_key IS NULL OR count(*) > 1
