-- The runs of consecutive days whose counts differ.
WITH gaps AS (
    SELECT table_name, column_name, value_day, max(abs_diff) AS gap
    FROM {{reconcile_warehouses}}
    WHERE value_day IS NOT NULL AND abs_diff > 0
    GROUP BY ALL
), starts AS (
    SELECT table_name, column_name, value_day FROM gaps
    EXCEPT
    SELECT table_name, column_name, value_day + 1 FROM gaps
)
SELECT
    g.table_name, g.column_name, s.value_day AS first_day, max(g.value_day) AS last_day,
    count(*) AS day_count, sum(gap)::BIGINT AS total_gap,
    first(g.value_day ORDER BY gap DESC, g.value_day) AS worst_day
FROM gaps g
ASOF JOIN starts s
    ON g.table_name = s.table_name AND g.column_name = s.column_name AND g.value_day >= s.value_day
GROUP BY 1, 2, 3
