-- The date cells of both warehouses, exact and rounded to milliseconds.
SELECT
    side, table_catalog, table_schema, table_name,
    lower(rtrim(column_name, ' ')) AS column_name,
    cell_value,
    (cell_value + to_microseconds(500 - (microsecond(cell_value) + 500) % 1000)) AS column_value
FROM (SELECT *, unnest(date_cells, recursive := true) FROM {{stored_rows}})
WHERE column_name IS NOT NULL
