-- The left rows that no right row follows within 24 hours, once all rows have arrived.
SELECT row_id, table_schema, table_name, row_key, loaded_at
FROM left_rows l
WHERE row_key IS NOT NULL AND loaded_at IS NOT NULL AND NOT EXISTS (
    FROM right_rows r
    WHERE lower(rtrim(r.table_name, ' ')) = lower(rtrim(l.table_name, ' '))
        AND r.row_key = l.row_key
        AND r.loaded_at BETWEEN l.loaded_at AND l.loaded_at + INTERVAL 24 HOURS
)
