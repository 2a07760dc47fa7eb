"""Jobs that track how factories change over time and between deployment stages."""

from pyspark.sql import DataFrame, SparkSession

from templatelens.plans._inputs import current, read_valid_templates
from templatelens.sources.store import Store
from templatelens.sources.tables import read_table
from templatelens.templates import activity_edits, comparison, history, stages
from templatelens.templates.archive import SnapshotArchive


def compare_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    left_id: int | None = None,
    right_id: int | None = None,
) -> DataFrame:
    """Write the cell-level differences between successive templates, or two given ones."""
    templates = read_valid_templates(spark, data_dir)
    if left_id is None and right_id is None:
        differences = comparison.compare_successive(templates)
    else:
        differences = comparison.compare_two(templates, left_id, right_id)
    return comparison.publish_differences(differences, Store(spark, output_dir))


def compare_imported_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    left_id: int | None = None,
    right_id: int | None = None,
) -> DataFrame:
    """Write the cell-level differences between any two previously imported snapshots."""
    archive = SnapshotArchive(Store(spark, data_dir))
    differences = comparison.compare_archived(archive, left_id, right_id)
    return comparison.publish_differences(differences, Store(spark, output_dir))


def summarize_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between successive templates by shredded table."""
    return comparison.summarize_differences(
        comparison.compare_successive(read_valid_templates(spark, data_dir))
    )


def activity_tree_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write minimal activity edit scripts between successive workflow versions; return counts."""
    edits = activity_edits.compute_edit_scripts(read_valid_templates(spark, data_dir))
    return activity_edits.summarize_edits(
        Store(spark, output_dir).publish("activity_edits", edits)
    )


def snapshot_column_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the copy settings retained, added and removed between successive templates."""
    return history.compare_copy_columns(read_valid_templates(spark, data_dir))


def resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every resource version, with the templates that start and end its validity range."""
    return history.resource_history(read_valid_templates(spark, data_dir))


def effective_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each root parameter's effective value and its source per deployment stage."""
    parameter_files = read_table(spark, data_dir, "parameter_files")
    return stages.effective_parameters(current(spark, data_dir), parameter_files)
