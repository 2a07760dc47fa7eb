-- The keys of the tables that have rows on both sides, with each side's newest row.
SELECT
    table_name, row_key,
    max(row_id) FILTER (side = 'left') AS left_id,
    max(row_id) FILTER (side = 'right') AS right_id
FROM {{stored_rows}}
GROUP BY table_name, row_key
QUALIFY count(left_id) OVER (PARTITION BY table_name) > 0
    AND count(right_id) OVER (PARTITION BY table_name) > 0
