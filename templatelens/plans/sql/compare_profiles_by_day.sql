-- Both sides' exported counts per day, for the tables that both catalogs have.
WITH counts AS (
    SELECT
        side, table_catalog, table_schema, table_name, column_name,
        column_value::DATE AS value_day, sum(row_count)::BIGINT AS n
    FROM {{import_profile_exports}}
    WHERE table_name IN (
        SELECT lower(rtrim(table_name, ' ')) FROM {{compare_catalogs_by_name}} WHERE missing IS NULL
    )
    GROUP BY ALL
)
SELECT
    coalesce(l.table_name, r.table_name) AS table_name,
    coalesce(l.column_name, r.column_name) AS column_name,
    coalesce(l.value_day, r.value_day) AS value_day,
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
    AND l.value_day IS NOT DISTINCT FROM r.value_day
