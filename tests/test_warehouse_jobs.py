"""Tests for the warehouse jobs' stored tables and reports, and for CSV import and export."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from templatelens.operators import joins
from templatelens.plans import catalogs, reconciliation
from templatelens.sources.csv_exports import read_csv, write_csv
from templatelens.sources.profile_exports import read_files
from templatelens.warehouses.imports import CATALOG_KEYS
from templatelens.warehouses.profiles import profile_tables
from templatelens.warehouses.reconciliation import reconcile
from templatelens.warehouses.typed_tables import as_warehouse
from tests.builders import write_tables
from tests.comparing import JOBS, assert_same_rows
from tests.models.values import fold, group_by


def rounded(value):
    if isinstance(value, datetime):
        return value + timedelta(microseconds=500 - (value.microsecond + 500) % 1000)
    return (
        datetime(value.year, value.month, value.day)
        if isinstance(value, date)
        else value
    )


def test_catalogs_round_trip_through_csv(spark, data, store):
    def get_table_key(row):
        return tuple(fold(row[name]) for name in CATALOG_KEYS["right_tables"])

    result_df = catalogs.import_catalog_exports(spark, data.path, store.folder)
    for name, key_columns in CATALOG_KEYS.items():
        source_rows = data.rows(name)
        assert_same_rows(
            store.table(name).read(), [map(rounded, r.values()) for r in source_rows]
        )
        key_counts = Counter(
            tuple(fold(row[col]) for col in key_columns) for row in source_rows
        )
        duplicate_keys = [
            (*key, count) for key, count in key_counts.items() if count > 1
        ]
        assert_same_rows(store.table(f"{name}_repeated_keys").read(), duplicate_keys)
    columns_by_table = group_by(data.rows("right_columns"), get_table_key)
    expected = []
    for row in data.rows("right_tables"):
        comments = [
            col["column_comment"]
            for col in columns_by_table.get(get_table_key(row), [])
        ]
        table_values = (rounded(row[name]) for name in result_df.columns[:-2])
        expected.append(
            (*table_values, len(comments), len(comments) - comments.count(None))
        )
    assert_same_rows(result_df, expected)


# These files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "a,n\nx,1,extra\n",
        "a,n\nx\n",
        "a,n\nx,one\n",
        'a,n\n"x"y,1\n',
        'a,n\n"x,1\n',
        "n,a\n1,2\n",
    ],
)
def test_read_csv_raises_on_malformed_export(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match="export.csv"):
        read_csv(spark, str(tmp_path), "a string, n int").collect()


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'a;n\r\n"x;y";1\r\n"";\r\n')
    df = read_csv(spark, str(tmp_path), sep=";")
    assert_same_rows(df, [("x;y", 1), ("", None)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_values_round_trip_with_lf_and_crlf(spark, tmp_path, line_end):
    rows = [
        (text, text)
        for text in ("a\nb", "a\r\nb", "a\rb", "a\r", "\n", "", None, '"\r"')
    ]
    df = spark.createDataFrame(rows, "first string, last string")
    write_csv(df, str(tmp_path / "export"), line_end=line_end)
    assert_same_rows(read_csv(spark, str(tmp_path / "export"), df.schema), rows)


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    line_texts = [f"line\r{index}" * (index % 3) for index in range(400)]
    export_path = tmp_path / "side=left" / "file_id=7" / "export.csv"
    export_path.parent.mkdir(parents=True)
    export_path.write_bytes(
        "".join(f"{text}\n" for text in line_texts).encode("utf-8-sig")
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        lines_df = read_files(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        lines_df, [(7, "left", *line) for line in enumerate(line_texts, 1)]
    )


def test_malformed_lines_are_quarantined_and_duplicate_keys_reported(
    spark, tmp_path, store
):
    # These lines are synthetic, and most are intentionally malformed.
    reason_by_line = {
        "TABLE_SCHEMA,TABLE_NAME": None,
        "s,t,c,2023-01-01,1": None,
        'S,"t",c, 2023-01-01 00:00:00.0004 ,2\r': None,
        's,"t,c,2023-01-01,1': "broken quoting",
        "s,t,c,2023-01-01,1,000": "wrong number of fields",
        "s, ,c,2023-01-01,1": "empty name",
        "s,t,c,2023-02-30,1": "bad value",
        "s,t,c,NULL,1.2E+05": "bad count",
    }
    lines = [
        {"file_id": 1, "line_no": number, "side": "left", "line_text": text}
        for number, text in enumerate(reason_by_line, 1)
    ]
    input_dir = write_tables(tmp_path, profile_lines=lines * 2)
    assert (
        reconciliation.import_profile_exports(spark, input_dir, store.folder).count()
        == 2
    )
    assert_same_rows(
        store.table("quarantined_lines").read().select("file_id", "line_no", "reason"),
        [
            (1, number, reason)
            for number, reason in enumerate(reason_by_line.values(), 1)
            if reason
        ],
    )
    duplicates = store.table("left_profile_repeated_keys").read()
    assert_same_rows(
        duplicates.select("column_value", "occurrences"), [(datetime(2023, 1, 1), 2)]
    )


def test_profiles_are_unchanged_when_targets_cannot_be_broadcast(
    spark, data, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    expected = data.stated("profile_date_columns").fetchall()
    assert_same_rows(reconciliation.profile_date_columns(spark, data.path), expected)


def test_typed_tables_are_reconciled(spark, store):
    orders = spark.range(6).selectExpr(
        "id", "DATE '2024-01-01' + int(id DIV 2) AS load_date"
    )
    migrated = orders.filter("id < 3").selectExpr(
        "CAST(load_date AS TIMESTAMP_NTZ) AS LOAD_DATE"
    )
    left = as_warehouse(
        {"core.orders": orders, "core.undated": orders.select("id")}, "left"
    )
    right = as_warehouse({"MAIN.MART.ORDERS": migrated}, "right")
    daily_diff_df = reconcile(left, right, store)
    assert_same_rows(
        daily_diff_df.selectExpr(
            "right_catalog", "right_schema", "day(value_day)", "missing", "abs_diff"
        ),
        [
            ("main", "mart", 1, None, 0),
            ("main", "mart", 2, None, 1),
            (None, None, 3, "SF", 2),
        ],
    )


def test_typed_table_profiles_match_source_value_counts(spark, data):
    expected = []
    for table, column in (
        ("orders", "o_orderdate"),
        ("lineitem", "l_shipdate"),
        ("events", "ts"),
    ):
        counts = Counter(
            rounded(row[0]) for row in data.database.table(table)[column].fetchall()
        )
        expected += [(table, column, *item, counts.total()) for item in counts.items()]
    assert_same_rows(JOBS["profile_typed_tables"](spark, data.path), expected)


def test_all_date_and_timestamp_types_are_profiled(spark):
    row = (1, date(2024, 1, 1), datetime(2024, 1, 1, 5, tzinfo=UTC), None)
    schema = "id int, `a.day` date, instant timestamp, at timestamp_ntz"
    df = spark.createDataFrame([row], schema)
    assert_same_rows(
        profile_tables({"dated": df, "undated": df.select("id")}),
        [
            ("dated", "a.day", datetime(2024, 1, 1), 1, 1),
            ("dated", "instant", datetime(2024, 1, 1, 5), 1, 1),
            ("dated", "at", None, 1, 1),
        ],
    )
