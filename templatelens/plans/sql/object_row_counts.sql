-- Every left object with the rows of its heap or clustered index.
SELECT
    object_id, schema_name, object_name, parent_object_id, object_type, type_desc,
    (
        SELECT sum(row_count)::BIGINT FROM left_partitions p
        WHERE p.object_id = o.object_id AND index_id <= 1
    ) AS row_count,
    create_date, modify_date
FROM left_objects o
