"""Tests for running jobs from the command line and for their handling of empty input."""

from pathlib import Path

import pytest

from templatelens import cli
from templatelens.session import get_shared_folder, stage
from templatelens.sources.tables import SCHEMAS
from tests.builders import write_tables
from tests.comparing import JOBS

# These jobs read files or an upstream job's output instead of the standard input tables.
JOBS_WITH_OTHER_INPUT = {
    "analyze_import",
    "compare_imported_snapshots",
    "compare_stored_digests",
    "import_catalog_files",
    "import_csv_folder",
    "import_delivery_folder",
    "check_csv_folder",
    "import_linked_files",
    "import_template_files",
    "reconcile_export_folder",
    "regroup_latest_snapshots",
    "stream_linked_files",
}
# These jobs iterate, fit models, write files or infer their schema, so they are the most likely
# to fail on empty input.
ALWAYS_RUN_EMPTY = """
    approx_column_cardinality approx_date_quantiles approx_key_overlap column_lineage
    compare_range_digests copy_lineage_report discover_table_keys import_catalog_exports
    learn_table_matches mismatch_downstream pivot_copy_activities reconcile_export_files
    rename_candidates stream_unreplicated_rows trigger_run_calendar
""".split()


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, sample, tmp_path):
    options = [
        "--first-day",
        "2024-08-01",
        "--days",
        "1",
        "--save",
        str(tmp_path / "runs"),
    ]
    cli.main(["trigger_run_calendar", sample.path, *options])
    days_df = spark.read.parquet(str(tmp_path / "runs")).selectExpr(
        "string(date(run_at_utc))"
    )
    assert {row[0] for row in days_df.collect()} - {None} == {"2024-08-01"}


def test_shows_result_by_default(sample, capsys):
    cli.main(
        ["profile_typed_tables", sample.path, "--names", "left_objects", "--show", "2"]
    )
    assert capsys.readouterr().out.count("left_objects") == 2


def test_run_cleans_up_only_its_own_staged_data(spark, sample):
    staged_df = stage(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    cli.main(["schedule_load", sample.path])
    assert (
        set(Path(get_shared_folder(spark)).iterdir()) == paths_before
        and staged_df.count() == 3
    )


def test_every_job_has_expected_columns_registered():
    assert cli.discover_jobs().keys() - JOBS_WITH_OTHER_INPUT == JOBS.keys()


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, marks=() if job in ALWAYS_RUN_EMPTY else pytest.mark.thorough)
        for job in sorted(JOBS.keys() - {"profile_typed_tables"})
    ],
)
def test_empty_input_returns_empty_result(spark, empty_tables, job):
    assert JOBS[job](spark, empty_tables).collect() == []
