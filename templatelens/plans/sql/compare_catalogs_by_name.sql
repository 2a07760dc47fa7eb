-- Every right table beside all left ones of the same name, outside the system schemas.
SELECT
    r.table_catalog AS right_catalog, r.table_schema AS right_schema, r.table_name,
    l.object_id AS left_object_id, l.schema_name AS left_schema,
    CASE WHEN l.object_id IS NULL THEN 'SQL' END AS missing,
    l.type_desc AS left_type, r.table_type AS right_type,
    l.row_count AS left_row_count, r.row_count AS right_row_count,
    lc.column_count AS left_column_count, rc.column_count AS right_column_count,
    lc.column_list AS left_column_list, rc.column_list AS right_column_list,
    l.create_date AS left_created, r.created AS right_created,
    l.modify_date AS left_altered, r.last_altered AS right_altered
FROM right_tables r
LEFT JOIN {{clean_table_list}} l
    ON lower(rtrim(l.object_name, ' ')) = lower(rtrim(r.table_name, ' '))
    AND lower(rtrim(l.schema_name, ' ')) NOT IN ('information_schema', 'sys')
LEFT JOIN {{column_lists}} lc
    ON lc.place = [lower(rtrim(l.schema_name, ' ')), lower(rtrim(l.object_name, ' '))]
LEFT JOIN {{column_lists}} rc
    ON rc.place = [
        lower(rtrim(r.table_catalog, ' ')),
        lower(rtrim(r.table_schema, ' ')),
        lower(rtrim(r.table_name, ' '))
    ]
WHERE lower(rtrim(r.table_schema, ' ')) <> 'information_schema'
