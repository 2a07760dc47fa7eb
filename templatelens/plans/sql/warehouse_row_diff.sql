-- The cells that differ between each key's newest rows, in the columns that both sides have.
WITH listed AS (
    SELECT side, table_name, row_id, list_concat(
        list_transform(date_cells, lambda c: {column_name: c.column_name, cell_value: strftime(
            (c.cell_value + to_microseconds(500 - (microsecond(c.cell_value) + 500) % 1000)),
            '%Y-%m-%d %H:%M:%S.%g'
        )}),
        text_cells
    ) AS cells
    FROM {{stored_rows}}
), firsts AS (
    SELECT
        side, table_name, row_id, lower(rtrim(cell.column_name, ' ')) AS column_name,
        first(cell.cell_value ORDER BY place) AS value
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM listed)
    WHERE cell.column_name IS NOT NULL
    GROUP BY ALL
), shared AS (
    SELECT table_name, column_name FROM firsts GROUP BY ALL HAVING count(DISTINCT side) = 2
)
SELECT
    k.table_name, row_key, s.column_name,
    CASE WHEN left_id IS NULL THEN 'L_MISS' WHEN right_id IS NULL THEN 'R_MISS' ELSE 'COL_DIFF' END
        AS diff_type,
    l.value AS left_value, r.value AS right_value
FROM {{paired_keys}} k
JOIN shared s ON s.table_name = k.table_name
LEFT JOIN firsts l ON l.side = 'left' AND l.row_id = left_id AND l.column_name = s.column_name
LEFT JOIN firsts r ON r.side = 'right' AND r.row_id = right_id AND r.column_name = s.column_name
WHERE lower(rtrim(l.value, ' ')) IS DISTINCT FROM lower(rtrim(r.value, ' '))
