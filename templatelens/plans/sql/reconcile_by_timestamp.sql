-- Both sides' counts per millisecond of each table's best date column.
WITH counts AS (SELECT *, row_count AS n FROM {{profile_date_columns}} WHERE is_best)
SELECT
    coalesce(l.table_name, r.table_name) AS table_name,
    coalesce(l.column_name, r.column_name) AS column_name,
    coalesce(l.column_value, r.column_value) AS column_value,
    l.table_schema AS left_schema,
    r.table_catalog AS right_catalog,
    r.table_schema AS right_schema,
    CASE WHEN l.side IS NULL THEN 'SQL' WHEN r.side IS NULL THEN 'SF' END AS missing,
    l.n AS left_count,
    r.n AS right_count,
    abs(coalesce(l.n, 0) - coalesce(r.n, 0)) AS abs_diff
FROM (FROM counts WHERE side = 'left') l
FULL JOIN (FROM counts WHERE side = 'right') r
    ON l.table_name = r.table_name
    AND l.column_name = r.column_name
    AND l.column_value IS NOT DISTINCT FROM r.column_value
