"""Tests that incremental CSV loads match a full import and avoid unnecessary rewrites."""

from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from pathlib import Path

import pytest

from templatelens.operators.narrowest_types import ColumnSummary, summarize_columns
from templatelens.plans.catalogs import import_delivery_folder
from templatelens.sources.csv_deliveries import IncrementalTable
from templatelens.sources.store import Store
from tests.comparing import assert_same_rows
from tests.interruptions import stopped_after_writing
from tests.test_untyped_csv import COLUMNS


@pytest.fixture
def deliver(spark, tmp_path, store):
    (table_dir := tmp_path / "csv" / "sales").mkdir(parents=True)

    def write_and_import(**deliveries):
        for name, text in deliveries.items():
            (table_dir / name).write_text(text)
        history_df = import_delivery_folder(spark, str(table_dir.parent), store.folder)
        return history_df, IncrementalTable(Store(spark, store.folder), "sales").read()

    return write_and_import


def test_merged_value_summaries_infer_column_type(spark):
    values = list(
        dict.fromkeys(value for column_values, _ in COLUMNS for value in column_values)
    )
    raw_df = spark.createDataFrame(
        [values], ", ".join(f"c{n} string" for n in range(len(values)))
    )
    summaries = dict(zip(values, summarize_columns(raw_df).values()))
    for column_values, expected_type in COLUMNS:
        value_summaries = [summaries[value] for value in column_values]
        merged = reduce(ColumnSummary.merge, value_summaries)
        assert merged == reduce(
            ColumnSummary.merge, reversed(value_summaries), ColumnSummary()
        )
        assert (
            merged.narrowest == merged.merge(summaries[None]).narrowest == expected_type
        )


def test_schema_evolution_preserves_raw_values(deliver):
    _, sales_df = deliver(a="id,price,seen,a.`b`\n1,1.5,2024-01-02,\n2,10.25,,\n")
    assert_same_rows(
        sales_df,
        [
            (1, Decimal("1.50"), date(2024, 1, 2), None),
            (2, Decimal("10.25"), None, None),
        ],
    )
    history_df, sales_df = deliver(
        b="Seen,note,a.`b`,PRICE\n2024-03-10 02:30:00.000,x,7,free\n"
    )
    assert sales_df.columns == ["id", "price", "seen", "a.`b`", "note"]
    assert_same_rows(
        sales_df,
        [
            (1, "1.5", datetime(2024, 1, 2), None, None),
            (2, "10.25", None, None, None),
            (None, "free", datetime(2024, 3, 10, 2, 30), 7, "x"),
        ],
    )
    assert_same_rows(
        history_df.filter("delivery = 'b'").drop("source_table", "delivery"),
        [
            (1, 1, "id", "absent", "int", "int", 1, 1),
            (1, 2, "price", "retyped", "decimal(4,2)", "string", 1, 0),
            (1, 3, "seen", "retyped", "date", "timestamp_ntz", 1, 0),
            (1, 4, "a.`b`", "retyped", "string", "int", 1, 0),
            (1, 5, "note", "added", None, "string", 1, 0),
        ],
    )


def test_compatible_delivery_appends_without_reprocessing_existing_files(
    deliver, store
):
    _, sales_df = deliver(a="n\n1\n")
    existing_files = set(sales_df.inputFiles())
    _, sales_df = deliver(
        a='"spoiled on purpose, so that reading it fails', b="n\n1\n2\n", c="n\n"
    )
    assert_same_rows(sales_df, [(1,), (1,), (2,)])
    assert existing_files < set(sales_df.inputFiles())
    stored_paths = set(Path(store.folder, "delivered").rglob("*"))
    deliver()
    assert set(Path(store.folder, "delivered").rglob("*")) == stored_paths


def test_loads_rows_exactly_once_when_interrupted_after_any_write(deliver):
    for table, name, value in (
        ("texts", "c", "1"),
        ("ledger", "b", "2"),
        ("rows", "a", "x"),
    ):
        with stopped_after_writing(table):
            deliver(**{name: f"n\n{value}\n"})
    history_df, sales_df = deliver()
    assert_same_rows(sales_df, [("1",), ("2",), ("x",)])
    assert_same_rows(
        history_df.select("delivery_no", "delivery", "change"),
        [(0, "b", "added"), (1, "a", "retyped"), (2, "c", "kept")],
    )


def test_malformed_delivery_fails_job_until_fixed(deliver):
    with pytest.raises(Exception, match="MALFORMED"):
        deliver(a="n,m\n1\n")
    assert_same_rows(deliver(a="n,m\n1,2\n")[1], [(1, 2)])


def test_rejects_folder_without_deliveries(deliver):
    with pytest.raises(ValueError, match="folder of deliveries"):
        deliver()
