-- The full type of every left column.
SELECT
    table_schema, table_name, column_name, ordinal_position,
    concat(
        if(kind = 'timestamp', 'rowversion', kind),
        CASE
            WHEN kind IN ('char', 'varchar', 'nchar', 'nvarchar', 'binary', 'varbinary')
                THEN concat('(', if(max_length = -1, 'MAX', max_length::VARCHAR), ')')
            WHEN kind IN ('datetime2', 'time', 'datetimeoffset')
                THEN concat('(', datetime_precision, ')')
            WHEN kind IN ('numeric', 'decimal')
                THEN concat('(', numeric_precision, ', ', numeric_scale, ')')
        END,
        CASE
            WHEN kind IN ('char', 'varchar', 'nchar', 'nvarchar')
                AND lower(rtrim(collation_name, ' ')) <> 'sql_latin1_general_cp1_ci_as'
                THEN ' COLLATE ' || collation_name
        END
    ) AS definition,
    lower(rtrim(is_nullable, ' ')) = 'yes' AS allows_null
FROM (
    SELECT *, lower(rtrim(data_type, ' ')) AS kind, character_maximum_length AS max_length
    FROM left_columns
)
