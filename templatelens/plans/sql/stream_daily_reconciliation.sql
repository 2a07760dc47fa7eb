-- Both sides' cells per table, column and day, once all rows have arrived.
SELECT
    *,
    CASE WHEN left_count IS NULL THEN 'SQL' WHEN right_count IS NULL THEN 'SF' END AS missing,
    abs(coalesce(left_count, 0) - coalesce(right_count, 0)) AS abs_diff
FROM (
    SELECT
        table_name, column_name, column_value::DATE AS value_day,
        nullif(count(*) FILTER (side = 'left'), 0) AS left_count,
        nullif(count(*) FILTER (side = 'right'), 0) AS right_count
    FROM {{stored_dates}}
    GROUP BY ALL
)
