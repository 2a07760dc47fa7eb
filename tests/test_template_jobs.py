"""Test the template jobs against pure-Python reference models."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from templatelens.sources.store import Store
from templatelens.sources.tables import SCHEMAS
from templatelens.templates.documents import sound_templates
from templatelens.templates.history import PAIR_COLUMNS
from templatelens.templates.shredded import TABLES
from tests.comparing import JOBS, assert_same_rows
from tests.models import factories, shredding
from tests.models.values import join_names

TABLE_NAMES = [table.name for table in TABLES]


@pytest.fixture(scope="module")
def layouts(spark):
    empty_df = sound_templates(spark.createDataFrame([], SCHEMAS["factory_templates"]))
    return {
        table.name: (table.build(empty_df).columns[1:], len(table.key))
        for table in TABLES
    }


def test_every_table_starts_with_key_columns(layouts):
    assert len(TABLES) == 29
    for table in TABLES:
        assert tuple(layouts[table.name][0][: len(table.key)]) == table.key


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_shredded_table_matches_reference_model(spark, data, table):
    model = getattr(shredding, table)
    expected = [
        (t.id, *row) for t in factories.sound(data.templates) for row in model(t)
    ]
    assert expected
    assert_same_rows(JOBS[f"shred_{table}"](spark, data.path), expected)


@pytest.mark.parametrize(
    "job",
    [
        "copy_file_lineage",
        "copy_lineage",
        "dangling_references",
        "dataflow_lineage",
        "dependency_closure",
        "deployment_waves",
        "duplicate_template_keys",
        "latest_documents",
        "migration_groups",
        "missing_template_names",
        "new_warehouse_services",
        "pivot_copy_activities",
        "refresh_current_resources",
        "resource_history",
        "resource_properties",
        "schedule_load",
        "snapshot_column_pairing",
        "stream_latest_templates",
        "stream_template_import",
        "table_lineage_edges",
        "trigger_reach",
        "unused_resources",
    ],
)
def test_job_matches_reference_model(spark, data, job):
    assert_same_rows(
        JOBS[job](spark, data.path), getattr(factories, job)(data.templates)
    )


def test_snapshot_diffs_are_partitioned_by_table_and_sorted(
    spark, data, layouts, store
):
    expected = list(factories.compare_snapshots(data.templates, layouts))
    assert_same_rows(
        JOBS["compare_snapshots"](spark, data.path, store.folder), expected
    )
    files = list(Path(store.folder).glob("snapshot_differences/*/*/*.parquet"))
    assert {file.parent.name for file in files} == {
        f"table_name={row[3]}" for row in expected
    }
    for file in files:
        arrow_table = pq.ParquetFile(file).read(
            [*PAIR_COLUMNS, "row_key", "column_name"]
        )
        sort_keys = [tuple(row.values()) for row in arrow_table.to_pylist()]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.costly
def test_snapshot_change_summary(spark, data, layouts):
    expected = factories.summarize_snapshot_changes(data.templates, layouts)
    assert_same_rows(JOBS["summarize_snapshot_changes"](spark, data.path), expected)


def test_dataset_targets(spark, data):
    left_tables = (
        data.stated("clean_table_list").select("schema_name, object_name").fetchall()
    )
    right_tables = [
        (row["table_schema"], row["table_name"]) for row in data.rows("right_tables")
    ]
    expected = factories.check_dataset_targets(
        data.templates, {"left": left_tables, "right": right_tables}
    )
    assert_same_rows(JOBS["check_dataset_targets"](spark, data.path), expected)


@pytest.mark.costly
def test_stored_table_analysis_matches_document_analysis(spark, data, layouts, store):
    summary_df = JOBS["analyze_imported_templates"](spark, data.path, store.folder)
    copy_rows = []
    dataflow_rows = []
    diff_rows = []
    expected = []
    for *older, latest in factories.group_templates_by_factory(data.templates):
        lineage_counts = []
        for model, rows in (
            (factories.copy_lineage, copy_rows),
            (factories.dataflow_lineage, dataflow_rows),
        ):
            rows += (factory_rows := list(model([latest])))
            lineage_counts += [
                len(factory_rows),
                sum(row[1] == "Yes" for row in factory_rows),
            ]
        diff_rows += (
            factory_rows := list(
                factories.compare_snapshots([*older[-1:], latest], layouts)
            )
        )
        previous_id, diff_count = (
            (older[-1].id, len(factory_rows)) if older else (None, None)
        )
        change_summary = (diff_count, join_names({row[3] for row in factory_rows}))
        expected.append(
            (
                latest.factory,
                latest.id,
                previous_id,
                len(older) + 1,
                *lineage_counts,
                *change_summary,
            )
        )
    assert_same_rows(summary_df, expected)
    expected_by_table = {
        "copy_lineage": copy_rows,
        "dataflow_lineage": dataflow_rows,
        "snapshot_differences": diff_rows,
    }
    for name, rows in expected_by_table.items():
        stored_df = Store(spark, f"{store.folder}/analysis").table(name).read()
        leading_columns = [*PAIR_COLUMNS, "table_name"] if rows is diff_rows else []
        assert_same_rows(
            stored_df.select(
                *leading_columns, *stored_df.drop(*leading_columns).columns
            ),
            rows,
        )


def test_effective_parameters(spark, data):
    expected = factories.effective_parameters(
        data.templates, data.rows("parameter_files")
    )
    assert_same_rows(JOBS["effective_parameters"](spark, data.path), expected)


@pytest.mark.costly
def test_import_reports_every_submission(spark, data):
    report_df = JOBS["import_templates"](spark, data.path)
    expected = factories.import_templates(data.templates)
    assert_same_rows(report_df.drop("error_message", "duration_sec"), expected)
    for row in report_df.collect():
        assert (row.error_message is None) == (row.status == "imported")
        assert (
            row.duration_sec is None
            if row.status == "rejected"
            else row.duration_sec >= 0
        )


@pytest.mark.costly
def test_archive_counts_each_row_once(spark, data):
    expected = [
        (t.id, table, t.factory, len(list(getattr(shredding, table)(t))))
        for t in factories.sound(data.templates)
        for table in TABLE_NAMES
    ]
    assert_same_rows(JOBS["archive_snapshots"](spark, data.path), expected)


def test_fingerprints_uniquely_identify_template_text(spark, data):
    result_df = JOBS["template_fingerprints"](spark, data.path)
    expected = factories.template_fingerprints(data.templates)
    assert_same_rows(result_df.drop("fingerprint", "compressed_length"), expected)
    text_by_id = {t.id: t.text for t in data.templates}
    pairs = {
        (text_by_id[row.template_id], row.fingerprint) for row in result_df.collect()
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert result_df.filter(
        "compressed_length IS NULL OR compressed_length <= 0"
    ).isEmpty()
