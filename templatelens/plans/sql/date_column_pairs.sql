-- Every common date column of every matched pair whose left table is counted.
SELECT
    right_catalog, right_schema, p.table_name, left_object_id, left_schema,
    left_row_count, right_row_count, column_name, data_type, is_best
FROM {{compare_catalogs_by_name}} p
JOIN {{common_date_columns}} c
    ON lower(rtrim(c.table_schema, ' ')) = lower(rtrim(p.left_schema, ' '))
    AND lower(rtrim(c.table_name, ' ')) = lower(rtrim(p.table_name, ' '))
WHERE left_row_count IS NOT NULL
