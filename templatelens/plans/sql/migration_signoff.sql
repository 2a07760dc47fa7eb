-- One verdict per old table, from the results of the four checks.
WITH listed AS (
    SELECT *, lower(rtrim(object_name, ' ')) AS table_name
    FROM {{clean_table_list}}
    WHERE lower(object_type) = 'u'
        AND lower(rtrim(schema_name, ' ')) NOT IN ('sys', 'information_schema')
), namesakes AS (
    SELECT left_object_id AS object_id, count(*) AS n FROM {{compare_catalogs_by_name}} GROUP BY ALL
), issues AS (
    SELECT left_object_id AS object_id, count(*) FILTER (issue <> 'right_only') AS n
    FROM {{column_drift}}
    GROUP BY ALL
), days AS (
    SELECT table_name, count(DISTINCT [value_day]) FILTER (abs_diff > 0) AS n
    FROM {{reconcile_warehouses}}
    GROUP BY ALL
), keys AS (
    SELECT table_name, coalesce(left_only_keys + right_only_keys + changed_keys, 0)::BIGINT AS n
    FROM (
        SELECT lower(rtrim(table_name, ' ')) AS table_name FROM left_rows
        INTERSECT
        SELECT lower(rtrim(table_name, ' ')) FROM right_rows
    )
    LEFT JOIN {{warehouse_diff_summary}} USING (table_name)
)
SELECT
    object_id, schema_name, object_name, row_count,
    coalesce(namesakes.n, 0) AS match_count,
    coalesce(issues.n, 0) AS column_issues,
    days.n AS mismatch_days,
    keys.n AS differing_keys,
    CASE
        WHEN match_count = 0 THEN 'missing'
        WHEN mismatch_days > 0 OR differing_keys > 0 THEN 'data_differs'
        WHEN column_issues > 0 THEN 'columns_differ'
        WHEN mismatch_days IS NULL AND differing_keys IS NULL THEN 'unchecked'
        ELSE 'passed'
    END AS verdict
FROM listed
LEFT JOIN namesakes USING (object_id)
LEFT JOIN issues USING (object_id)
LEFT JOIN days USING (table_name)
LEFT JOIN keys USING (table_name)
