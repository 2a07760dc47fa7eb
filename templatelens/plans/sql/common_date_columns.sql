-- The left date columns that are dates on the right too, and each table's best.
WITH common AS (
    SELECT
        table_schema, table_name, column_name, data_type, ordinal_position,
        CASE
            WHEN lower(rtrim(column_name, ' ')) LIKE 'load%date%' THEN 1
            WHEN lower(rtrim(column_name, ' ')) LIKE 'modified%date' THEN 2
            WHEN lower(rtrim(column_name, ' ')) LIKE 'create%date%' THEN 3
            ELSE 4
        END AS priority
    FROM left_columns l
    WHERE lower(rtrim(data_type, ' ')) IN ('date', 'datetime', 'datetime2') AND EXISTS (
        FROM right_columns r
        WHERE lower(rtrim(r.data_type, ' ')) IN ('date', 'timestamp_ntz', 'timestamp_ltz')
            AND lower(rtrim(r.table_name, ' ')) = lower(rtrim(l.table_name, ' '))
            AND lower(rtrim(r.column_name, ' ')) = lower(rtrim(l.column_name, ' '))
    )
)
SELECT *, 1 = row_number() OVER (
    PARTITION BY lower(rtrim(table_schema, ' ')), lower(rtrim(table_name, ' '))
    ORDER BY priority, ordinal_position DESC,
        lower(rtrim(column_name, ' ')), column_name, table_name, table_schema
) AS is_best
FROM common
