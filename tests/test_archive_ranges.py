"""Tests that reads of recent snapshots prune the partitions of older ID ranges."""

from pathlib import Path

import pytest

from templatelens.plans.template_imports import regroup_latest_snapshots
from templatelens.sources.store import Store
from templatelens.templates import comparison
from templatelens.templates.archive import SnapshotArchive
from tests.builders import resource, make_submission, write_tables
from tests.comparing import JOBS, assert_same_rows

# Three ID ranges of three exports each. Factory 2 has no exports after the middle range.
FACTORY_BY_TEMPLATE = {10: 1, 20: 2, 30: 1, 40: 1, 50: 2, 60: 1, 70: 1, 80: 1, 90: 1}
LATEST_VERSIONS = [(90, 1, "v90"), (50, 2, "v50")]


def select_versions(selection):
    return selection.table("datasets").select(
        "template_id", "factory_id", "dataset_type"
    )


def filter_dataset_costs(costs_df):
    return costs_df.filter("table_name = 'datasets'").drop("table_name")


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Return a store whose oldest partition is corrupted, along with its read cost report."""
    exports = [
        make_submission(
            template_id,
            resource("datasets", "d", type=f"v{template_id}"),
            factory_id=factory_id,
        )
        for template_id, factory_id in FACTORY_BY_TEMPLATE.items()
    ]
    folder = write_tables(tmp_path_factory.mktemp("exports"), factory_templates=exports)
    store = Store(spark, tmp_path_factory.mktemp("archive"))
    costs_df = JOBS["snapshot_read_costs"](
        spark, folder, store.folder, templates_per_range=3
    )
    oldest_files = list(Path(store.folder).glob("history/*/*/*/id_range=0/*.parquet"))
    assert oldest_files
    for file in oldest_files:
        # Deliberately corrupt the row data while leaving the Parquet footer intact.
        content = file.read_bytes()
        data_size = len(content) - 12 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(content[:4] + b"\xff" * data_size + content[4 + data_size :])
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    return store, costs_df


def test_read_costs_report_scanned_ranges(archived):
    expected = [(10, 30, 3, 0, 0, 0), (40, 60, 3, 1, 3, 1), (70, 90, 3, 1, 3, 1)]
    assert_same_rows(filter_dataset_costs(archived[1]), expected)


def test_reading_latest_snapshots_prunes_oldest_partition(archived):
    archive = SnapshotArchive(archived[0])
    assert_same_rows(select_versions(archive.latest()), LATEST_VERSIONS)
    assert_same_rows(
        archive.snapshot(40)["datasets"].select("dataset_type"), [("v40",)]
    )
    with pytest.raises(Exception, match="id_range=0"):
        archive.history("datasets").collect()


def test_comparing_snapshots_prunes_oldest_partition(archived):
    diff_df = comparison.compare_archived(SnapshotArchive(archived[0]), 60, 90)
    assert_same_rows(diff_df.select("left_value", "right_value"), [("v60", "v90")])


def test_regrouping_reduces_scan_to_one_range_and_preserves_snapshots(spark, archived):
    costs_df = regroup_latest_snapshots(spark, archived[0].folder)
    assert_same_rows(
        filter_dataset_costs(costs_df).filter("rows_read > 0"), [(50, 90, 2, 2, 2, 2)]
    )
    archive = SnapshotArchive(archived[0])
    assert_same_rows(select_versions(archive.latest()), LATEST_VERSIONS)
    assert_same_rows(
        archive.snapshots().select("template_id", "factory_id"),
        FACTORY_BY_TEMPLATE.items(),
    )
