-- The distinct usable lines of the profile exports.
WITH records AS (
    SELECT side, regexp_replace(line_text, '\r$', '') || ',' AS record
    FROM profile_lines
    WHERE line_no <> 1 AND side IN ('left', 'right')
), split AS (
    SELECT side, list_transform(
        regexp_extract_all(record, '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM records
    WHERE regexp_full_match(record, '(("([^"]|"")*"|[^,"]*),)+')
), typed AS (
    SELECT
        side,
        list_transform(fields[:-3], lambda f: lower(rtrim(f, ' '))) AS names,
        trim(fields[-2], ' ') AS value_text,
        try_cast(value_text[:26] AS TIMESTAMP) AS exact,
        fields[-1] AS count_text
    FROM split
    WHERE len(fields) = if(side = 'left', 5, 6)
)
SELECT DISTINCT
    side, names[-4] AS table_catalog, names[-3] AS table_schema, names[-2] AS table_name,
    names[-1] AS column_name,
    (exact + to_microseconds(500 - (microsecond(exact) + 500) % 1000)) AS column_value,
    try_cast(count_text AS BIGINT) AS row_count
FROM typed
WHERE NOT list_contains(names, '')
    AND regexp_full_match(count_text, '[0-9]{1,18}')
    AND (upper(value_text) IN ('', 'NULL') OR year(exact) > 0 AND regexp_full_match(
        value_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)?'
    ))
