-- The least-squares line through each table's daily loads, with every idle day written out.
WITH daily AS (
    SELECT table_schema, table_name, loaded_at::DATE AS loaded_on, count(*) AS loaded
    FROM {{stored_rows}}
    WHERE side = 'left' AND loaded_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT *, unnest(range(day_count))::INTEGER AS x
    FROM (
        SELECT
            table_schema, table_name, min(loaded_on) AS first_day,
            max(loaded_on) - min(loaded_on) + 1 AS day_count
        FROM daily
        GROUP BY ALL
    )
    WHERE day_count >= 14
), fitted AS (
    SELECT
        c.*, coalesce(loaded, 0) AS y,
        regr_intercept(y, x) OVER per_table AS intercept, regr_slope(y, x) OVER per_table AS slope
    FROM calendar c
    LEFT JOIN daily d
        ON d.table_schema = c.table_schema AND d.table_name = c.table_name
        AND loaded_on = first_day + x
    WINDOW per_table AS (PARTITION BY c.table_schema, c.table_name)
), residuals AS (
    SELECT
        *, y - intercept - slope * x AS residual,
        sqrt(avg(residual * residual) OVER (PARTITION BY table_schema, table_name)) AS rmse,
        intercept + slope * day_count AS next_day_rows
    FROM fitted
)
SELECT
    table_schema, table_name, first_day, day_count,
    any_value(if(abs(intercept) < 1e-6, 0, intercept)) AS intercept,
    any_value(if(abs(slope) < 1e-6, 0, slope)) AS slope,
    any_value(if(abs(rmse) < 1e-6, 0, rmse)) AS rmse,
    any_value(if(abs(next_day_rows) < 1e-6, 0, next_day_rows)) AS next_day_rows,
    count(*) FILTER (abs(residual) - 3 * rmse > 0.001) AS unusual_days
FROM residuals
GROUP BY 1, 2, 3, 4
