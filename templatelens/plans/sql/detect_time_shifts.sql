-- Each date column's best shift and cut, found by applying every candidate to every value.
WITH counted AS (
    SELECT
        table_name, column_name, epoch_us(cell_value) AS micros,
        count(*) FILTER (side = 'left') AS n_left, count(*) FILTER (side = 'right') AS n_right
    FROM {{stored_dates}}
    WHERE cell_value IS NOT NULL
    GROUP BY ALL
), units(cut_unit, size) AS (
    VALUES ('microsecond', 1), ('millisecond', 1000), ('second', 1000000), ('day', 86400000000)
), shifted AS (
    SELECT *, micros + shift_minutes * 60000000 AS moved
    FROM counted, units, generate_series(-840, 840, 15) AS shifts(shift_minutes)
    WHERE n_left > 0
), cut AS (
    SELECT
        table_name, column_name, shift_minutes, cut_unit, size,
        moved - (moved % size + size) % size AS micros, sum(n_left) AS n
    FROM shifted
    GROUP BY ALL
), tried AS (
    SELECT
        table_name, column_name, shift_minutes, cut_unit, size,
        sum(least(n, coalesce(n_right, 0)))::BIGINT AS explained_values
    FROM cut LEFT JOIN counted USING (table_name, column_name, micros)
    GROUP BY ALL
), totals AS (
    SELECT
        table_name, column_name, sum(n_left)::BIGINT AS left_values,
        sum(n_right)::BIGINT AS right_values, sum(least(n_left, n_right))::BIGINT AS equal_values
    FROM counted
    GROUP BY ALL
)
SELECT
    table_name, column_name, left_values, right_values, shift_minutes::INT AS shift_minutes,
    cut_unit, equal_values, explained_values, explained_values / right_values AS explained_share
FROM tried JOIN totals USING (table_name, column_name)
WHERE right_values > 0
QUALIFY row_number() OVER (
    PARTITION BY table_name, column_name
    ORDER BY explained_values DESC, abs(shift_minutes), shift_minutes DESC, size
) = 1
