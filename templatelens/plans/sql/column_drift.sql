-- The columns with an issue, in matched tables that both have columns.
WITH pairs AS (
    SELECT right_catalog, right_schema, table_name, left_object_id, left_schema
    FROM {{compare_catalogs_by_name}}
), old_columns AS (
    SELECT DISTINCT ON (pair, folded) p AS pair, lower(rtrim(column_name, ' ')) AS folded, c.*
    FROM pairs p
    JOIN left_columns c
        ON lower(rtrim(c.table_schema, ' ')) = lower(rtrim(p.left_schema, ' '))
        AND lower(rtrim(c.table_name, ' ')) = lower(rtrim(p.table_name, ' '))
    ORDER BY ordinal_position
), new_columns AS (
    SELECT DISTINCT ON (pair, folded) p AS pair, lower(rtrim(column_name, ' ')) AS folded, c.*
    FROM pairs p
    JOIN right_columns c
        ON lower(rtrim(c.table_catalog, ' ')) = lower(rtrim(p.right_catalog, ' '))
        AND lower(rtrim(c.table_schema, ' ')) = lower(rtrim(p.right_schema, ' '))
        AND lower(rtrim(c.table_name, ' ')) = lower(rtrim(p.table_name, ' '))
    ORDER BY ordinal_position
), compared AS (
    SELECT
        coalesce(l.pair, r.pair) AS tables,
        coalesce(l.folded, r.folded) AS column_name,
        CASE
            WHEN r.folded IS NULL THEN 'left_only'
            WHEN l.folded IS NULL THEN 'right_only'
            WHEN lower(rtrim(l.data_type, ' ')) IN ('date', 'datetime', 'datetime2')
                AND lower(rtrim(r.data_type, ' ')) NOT IN ('date', 'timestamp_ntz', 'timestamp_ltz')
                THEN 'date_lost'
            WHEN l.character_maximum_length > 0 AND r.character_maximum_length > 0
                AND r.character_maximum_length < l.character_maximum_length THEN 'shorter'
            WHEN lower(rtrim(l.is_nullable, ' ')) <> lower(rtrim(r.is_nullable, ' '))
                THEN 'nullability'
        END AS issue,
        l.data_type AS left_type, r.data_type AS right_type,
        l.character_maximum_length AS left_length, r.character_maximum_length AS right_length
    FROM old_columns l
    FULL JOIN new_columns r ON l.pair = r.pair AND l.folded = r.folded
)
SELECT tables.* EXCLUDE (left_schema), compared.* EXCLUDE (tables)
FROM compared
WHERE issue IS NOT NULL
    AND EXISTS (FROM old_columns WHERE pair = tables)
    AND EXISTS (FROM new_columns WHERE pair = tables)
