-- A verdict for every common date column, from its counts by day and by value.
WITH profile AS (FROM {{profile_date_columns}}), counts AS (
    SELECT
        side, table_catalog, table_schema, table_name, column_name, is_day,
        if(is_day, column_value::DATE::TIMESTAMP, column_value) AS moment, sum(row_count) AS n
    FROM profile, (VALUES (true), (false)) grains(is_day)
    GROUP BY ALL
), gaps AS (
    SELECT
        coalesce(l.table_name, r.table_name) AS table_name,
        coalesce(l.column_name, r.column_name) AS column_name,
        coalesce(l.is_day, r.is_day) AS is_day,
        coalesce(l.moment, r.moment) AS moment,
        max(abs(coalesce(l.n, 0) - coalesce(r.n, 0))) AS gap
    FROM (FROM counts WHERE side = 'left') l
    FULL JOIN (FROM counts WHERE side = 'right') r
        ON l.table_name = r.table_name
        AND l.column_name = r.column_name
        AND l.is_day = r.is_day
        AND l.moment IS NOT DISTINCT FROM r.moment
    GROUP BY 1, 2, 3, 4
), sizes AS (
    SELECT
        table_name, column_name, bool_or(is_best) AS is_best,
        sum(if(side = 'left', row_count, 0))::BIGINT AS left_total,
        sum(if(side = 'right', row_count, 0))::BIGINT AS right_total
    FROM profile
    GROUP BY ALL
)
SELECT
    table_name, column_name, is_best, left_total, right_total,
    count(*) FILTER (is_day) AS day_count,
    count(*) FILTER (is_day AND gap > 0) AS mismatch_days,
    (sum(gap) FILTER (is_day))::BIGINT AS day_gap,
    count(*) FILTER (NOT is_day) AS value_count,
    count(*) FILTER (NOT is_day AND gap > 0) AS mismatch_values,
    (sum(gap) FILTER (NOT is_day))::BIGINT AS value_gap,
    min(moment::DATE) FILTER (is_day AND gap > 0) AS first_mismatch_day,
    max(moment::DATE) FILTER (is_day AND gap > 0) AS last_mismatch_day,
    CASE
        WHEN mismatch_days > 0 THEN 'days_differ'
        WHEN mismatch_values > 0 THEN 'times_differ'
        ELSE 'equal'
    END AS verdict
FROM sizes JOIN gaps USING (table_name, column_name)
GROUP BY table_name, column_name, is_best, left_total, right_total
