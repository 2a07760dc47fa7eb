"""Tests for table statistics, column definitions, keys and trends against hand-computed values."""

from datetime import date, datetime, timedelta

from tests.builders import make_warehouse_row, write_tables
from tests.comparing import JOBS, assert_same_rows

OBJECTS = [
    {
        "object_id": object_id,
        "schema_name": "core",
        "object_name": name,
        "object_type": object_type,
    }
    for object_id, name, object_type in [
        (0, "Heap", "U "),
        (1, "Tree", "U"),
        (2, "Bare", "U"),
        (3, "V", "V"),
    ]
]
# (object_id, index_id, row_count) for each partition.
PARTITIONS = [
    (0, 0, 1),
    (0, 0, 1),
    (0, 2, 2),
    (1, 1, 2**40),
    (1, 1, None),
    (2, 5, 7),
    (9, 1, 3),
]
# (data type, length, precision, scale, collation, expected definition) for each column.
COLUMN_DEFINITIONS = [
    ("INT ", None, 10, 0, None, "int"),
    ("nvarchar", -1, None, None, "SQL_Latin1_General_CP1_CI_AS", "nvarchar(MAX)"),
    ("char", 3, None, None, "Latin1_General_BIN", "char(3) COLLATE Latin1_General_BIN"),
    ("varbinary", 16, None, None, "Latin1_General_BIN", "varbinary(16)"),
    ("decimal", None, 20, 3, None, "decimal(20, 3)"),
    ("datetime2", None, None, None, None, "datetime2(7)"),
    ("datetime", None, None, None, None, "datetime"),
    ("timestamp", None, None, None, None, "rowversion"),
]


def test_statistics_avoid_double_counting_and_flag_stale_row_counts(spark, tmp_path):
    right_defaults = {
        "table_catalog": "MAIN",
        "table_schema": "CORE",
        "table_type": "BASE TABLE",
    }
    folder = write_tables(
        tmp_path,
        left_objects=OBJECTS,
        left_partitions=[
            dict(zip(("object_id", "index_id", "row_count"), p)) for p in PARTITIONS
        ],
        left_rows=[
            make_warehouse_row(n, name, n)
            for n, name in enumerate(["Heap", "heap ", "Tree"])
        ],
        right_tables=[
            right_defaults | {"table_name": "HEAP", "row_count": 1},
            right_defaults | {"table_name": "TREE", "row_count": 5},
            right_defaults | {"table_name": "V", "table_type": "VIEW"},
        ],
        right_rows=[make_warehouse_row(1, "HEAP", 1)],
    )
    counts_df = JOBS["object_row_counts"](spark, folder).select(
        "object_name", "row_count"
    )
    assert_same_rows(
        counts_df, [("Heap", 2), ("Tree", 2**40), ("Bare", None), ("V", None)]
    )
    assert_same_rows(
        JOBS["stale_row_counts"](spark, folder),
        [
            ("left", None, "core", "Tree", 2**40, 1),
            ("left", None, "core", "Bare", None, 0),
            ("right", "MAIN", "CORE", "TREE", 5, 0),
        ],
    )


def test_column_definitions_include_only_attributes_relevant_to_type(spark, tmp_path):
    fields = "data_type character_maximum_length numeric_precision numeric_scale collation_name"
    columns = [
        dict(
            zip(fields.split(), row),
            datetime_precision=7,
            is_nullable="NO" if n else "yes ",
        )
        for n, row in enumerate(COLUMN_DEFINITIONS)
    ]
    result_df = JOBS["column_definitions"](
        spark, write_tables(tmp_path, left_columns=columns)
    )
    expected = [(row[-1], n == 0) for n, row in enumerate(COLUMN_DEFINITIONS)]
    assert_same_rows(result_df.select("definition", "allows_null"), expected)


def test_detects_duplicate_and_null_keys_per_side_schema_and_table(spark, tmp_path):
    left = [
        make_warehouse_row(4, "T", 1),
        make_warehouse_row(9, "t ", 1),
        make_warehouse_row(5, "T", 1, schema="other"),
    ]
    right = [make_warehouse_row(1, "T", 1), make_warehouse_row(2, "T", None)]
    assert_same_rows(
        JOBS["duplicate_row_keys"](
            spark, write_tables(tmp_path, left_rows=left, right_rows=right)
        ),
        [
            ("left", None, "core", "t", 1, "duplicate_key", 2, 4, 9),
            ("right", "main", "core", "t", None, "null_key", 1, 2, 2),
        ],
    )


def test_load_trends_detect_linear_growth_and_single_spike(spark, tmp_path):
    loads = {"rise": range(1, 16), "burst": [1] * 7 + [16] + [1] * 7, "young": [5] * 13}
    rows = [
        make_warehouse_row(0, table, None, datetime(2024, 3, 1, 23) + timedelta(day))
        for table, daily_counts in loads.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    assert_same_rows(
        JOBS["learn_load_trends"](spark, write_tables(tmp_path, left_rows=rows)),
        [
            ("core", "rise", date(2024, 3, 1), 15, 1.0, 1.0, 0.0, 16.0, 0),
            ("core", "burst", date(2024, 3, 1), 15, 2.0, 0.0, 14**0.5, 2.0, 1),
        ],
    )
