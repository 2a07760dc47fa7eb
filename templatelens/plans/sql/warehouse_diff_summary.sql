-- The one-sided, changed and equal keys of every table that differs.
WITH changes AS (
    SELECT
        table_name, count(DISTINCT [row_key]) AS changed,
        string_agg(DISTINCT column_name, ', ' ORDER BY column_name) AS changed_columns
    FROM {{warehouse_row_diff}}
    WHERE diff_type = 'COL_DIFF'
    GROUP BY ALL
), presence AS (
    SELECT
        table_name,
        count(*) FILTER (right_id IS NULL) AS left_only_keys,
        count(*) FILTER (left_id IS NULL) AS right_only_keys,
        count(*) FILTER (left_id IS NOT NULL AND right_id IS NOT NULL) AS on_both
    FROM {{paired_keys}}
    GROUP BY ALL
)
SELECT
    table_name, left_only_keys, right_only_keys, coalesce(changed, 0) AS changed_keys,
    on_both - changed_keys AS equal_keys, changed_columns
FROM presence
LEFT JOIN changes USING (table_name)
WHERE left_only_keys + right_only_keys + changed_keys > 0
