"""Test that streaming results match batch results regardless of order, batching and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from templatelens.plans import reconciliation, streams
from templatelens.plans.sql import has_statement
from templatelens.sources.profile_exports import get_invalid_lines, parse_lines
from templatelens.sources.tables import read_table
from templatelens.streaming import templates
from tests.builders import resource, make_warehouse_row, make_submission, write_tables
from tests.comparing import assert_same_rows
from tests.interruptions import stopped_after_writing
from tests.models import factories

pytestmark = pytest.mark.costly

ROW_TABLES = ("left_rows", "right_rows")


def run_in_batches(spark, data, input_dir, store, job, inputs, stop_after):
    """Run a job on three shuffled batches, crashing during the second, and verify the result."""
    tables = {name: data.rows(name) for name in inputs}
    for rows in tables.values():
        random.Random(len(rows)).shuffle(rows)
    for batch_index in range(3):
        write_tables(
            input_dir, **{name: rows[batch_index::3] for name, rows in tables.items()}
        )
        if batch_index == 1:
            with stopped_after_writing(stop_after):
                job(spark, str(input_dir), store.folder)
        result_df = job(spark, str(input_dir), store.folder)
    if has_statement(job.__name__):
        assert_same_rows(result_df, data.stated(job.__name__).fetchall())
    else:
        assert_same_rows(result_df, getattr(factories, job.__name__)(data.templates))


@pytest.mark.parametrize(
    ("job", "inputs", "stop_after"),
    [
        (streams.stream_latest_templates, ["factory_templates"], "latest_templates"),
        (streams.stream_daily_reconciliation, ROW_TABLES, "daily_comparison"),
        (streams.stream_unreplicated_rows, ROW_TABLES, "suspects"),
        (streams.stream_unreplicated_rows, ROW_TABLES, "unreplicated_rows"),
    ],
)
def test_restarts_do_not_affect_results(
    spark, data, tmp_path, store, job, inputs, stop_after
):
    run_in_batches(spark, data, tmp_path, store, job, inputs, stop_after)


def test_invalid_templates_are_quarantined_once(spark, data, tmp_path, store):
    job = streams.stream_template_import
    run_in_batches(
        spark, data, tmp_path, store, job, ["factory_templates"], "resources"
    )
    quarantined_df = (
        store.table("quarantined_templates").read().filter("reason IS NOT NULL")
    )
    invalid_ids = [(t.id,) for t in data.templates if not t.is_sound]
    assert_same_rows(quarantined_df.select("template_id"), invalid_ids)


def test_invalid_lines_are_quarantined_once_per_delivery(spark, data, tmp_path, store):
    job = streams.stream_profile_import
    run_in_batches(
        spark, data, tmp_path, store, job, ["profile_lines"], "daily_profile_totals"
    )
    expected_df = get_invalid_lines(
        parse_lines(read_table(spark, data.path, "profile_lines"))
    )
    assert_same_rows(
        store.table("quarantined_stream_lines").read(), expected_df.collect()
    )


def test_overflow_does_not_block_other_totals(spark, tmp_path, store):
    # These synthetic counts are deliberately large enough to overflow when summed.
    overflow_lines = [
        f"s,big,c,2023-01-01 0{hour}:00:00,{'9' * 18}" for hour in range(10)
    ]
    lines = [
        {"file_id": 1, "line_no": line_no, "side": "left", "line_text": text}
        for line_no, text in enumerate([*overflow_lines, "s,small,c,2023-01-01,3"], 2)
    ]
    input_dir = write_tables(tmp_path, profile_lines=lines)
    totals_df = streams.stream_profile_import(spark, input_dir, store.folder)
    assert_same_rows(
        totals_df.select("table_name", "row_count"), [("big", None), ("small", 3)]
    )
    assert_same_rows(
        store.table("overflowed_totals").read().select("table_name"), [("big",)]
    )
    totals_df = reconciliation.profile_export_totals(spark, input_dir)
    assert_same_rows(
        totals_df.select("table_name", "total_rows"), [("big", None), ("small", 3)]
    )


def test_batch_with_late_row_prunes_date_partitions(spark, tmp_path, store):
    def make_rows(*keys):
        return [
            make_warehouse_row(n, "t", n, datetime(2024, 1, 1) + timedelta(10 * n))
            for n in keys
        ]

    input_dir = write_tables(
        tmp_path, left_rows=make_rows(0, 2), right_rows=make_rows(1, 3)
    )
    streams.stream_unreplicated_rows(spark, input_dir, store.folder)
    for partition in ("suspects/date=2024-01-21", "right_arrivals/date=2024-01-31"):
        (file,) = Path(store.folder, partition).glob("*.parquet")
        file.write_text("spoiled on purpose, so that reading it fails")
    write_tables(tmp_path, left_rows=make_rows(1, 5), right_rows=make_rows(0))
    unreplicated_df = streams.stream_unreplicated_rows(spark, input_dir, store.folder)
    assert_same_rows(unreplicated_df.select("row_id"), [(2,), (5,)])


def test_resources_are_listed_from_splittable_files(
    spark, tmp_path, store, monkeypatch
):
    staged_rows = []
    original_resource_list = templates.resource_list

    def resource_list_spy(parsed_df):
        staged_df = spark.read.parquet(*parsed_df.inputFiles())
        staged_rows.extend(
            staged_df.selectExpr("document", "resource_texts.resource_name").collect()
        )
        return original_resource_list(parsed_df)

    monkeypatch.setattr(templates, "resource_list", resource_list_spy)
    # The second body is synthetic, deliberately malformed JSON.
    submissions = [
        make_submission(1, resource("datasets", "d")),
        make_submission(2, body="{"),
    ]
    input_dir = write_tables(tmp_path, factory_templates=submissions)
    resources_df = streams.stream_template_import(spark, input_dir, store.folder)
    assert_same_rows(resources_df.select("template_id", "resource_name"), [(1, "d")])
    assert dict(staged_rows) == {None: ["d"], "{": None}
