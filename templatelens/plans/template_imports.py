"""Jobs that import, validate and archive templates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from templatelens.operators.pivot import describe_columns
from templatelens.plans._inputs import read_valid_templates, read_submissions
from templatelens.session import stage
from templatelens.sources.store import Store
from templatelens.sources.template_files import read_linked_parts
from templatelens.templates import copy_table, inventory, linked_sets, quality
from templatelens.templates.archive import TEMPLATES_PER_RANGE, SnapshotArchive
from templatelens.templates.current_resources import CurrentResources
from templatelens.templates.documents import get_latest_per_factory, parse_templates
from templatelens.templates.importer import TemplateImporter
from templatelens.templates.shredded import stage_for_shredding


def import_templates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, register and shred new submissions, and report on all submissions."""
    return TemplateImporter(Store(spark, output_dir)).run(
        read_submissions(spark, data_dir)
    )


def import_template_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a folder of ``<factory_id>/<template_id>.json`` files instead of a table."""
    return TemplateImporter(Store(spark, output_dir)).run(data_dir)


def import_linked_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import multi-part exports from ``<factory_id>/<template_id>/<name>_<part_no>.json``."""
    return linked_sets.import_sets(
        read_linked_parts(spark, data_dir), Store(spark, output_dir)
    )


def archive_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all importable templates and return row counts per snapshot and table.

    The latest templates are then rewritten in a separate load. This replaces their snapshots and
    isolates the most frequently read data in its own files.
    """
    archive = SnapshotArchive(Store(spark, output_dir))
    templates = stage_for_shredding(read_valid_templates(spark, data_dir))
    archive.add(templates)
    latest_ids = stage(
        get_latest_per_factory(templates.select("factory_id", "template_id"))
    )
    archive.add(
        stage(templates.join(latest_ids, "template_id", "left_semi").hint("rebalance"))
    )
    return archive.row_counts()


def snapshot_read_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    templates_per_range: int = TEMPLATES_PER_RANGE,
) -> DataFrame:
    """Archive importable templates by ID range and report the cost of reading the latest ones."""
    archive = SnapshotArchive(Store(spark, output_dir), templates_per_range)
    archive.add(stage_for_shredding(read_valid_templates(spark, data_dir)))
    return archive.read_costs(archive.latest())


def regroup_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the latest imported snapshots so that readers can skip all older files."""
    archive = SnapshotArchive(Store(spark, data_dir))
    archive.regroup(archive.latest())
    return archive.read_costs(archive.latest())


def refresh_current_resources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: date = date(2024, 4, 1),
) -> DataFrame:
    """Merge submissions into the current resources table in two loads, split by export time."""
    table = CurrentResources(Store(spark, output_dir))
    submissions = read_submissions(spark, data_dir)
    is_first_load = f"exported_at < TIMESTAMP_NTZ '{second_load_from}'"
    table.merge(submissions.filter(is_first_load))
    table.merge(submissions.filter(f"NOT {is_first_load}"))
    return table.read()


def pivot_copy_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``copy_activities`` with one column per setting, and describe those columns."""
    pivoted_df = copy_table.copy_activities(read_valid_templates(spark, data_dir))
    published_df = Store(spark, output_dir).publish("copy_activities", pivoted_df)
    return describe_columns(
        published_df, published_df.columns[len(copy_table.ROW_KEY) :]
    )


def template_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and hash of every valid template to detect unchanged resubmissions."""
    return inventory.compute_fingerprints(read_submissions(spark, data_dir))


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factory's latest valid document, whether or not it is importable."""
    return inventory.latest_documents(read_submissions(spark, data_dir))


def resource_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every resource's top-level properties, including those not mapped to any table."""
    return inventory.resource_properties(read_valid_templates(spark, data_dir))


def duplicate_template_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate resource names and activity names within each template."""
    return quality.find_duplicate_names(
        parse_templates(read_submissions(spark, data_dir))
    )


def missing_template_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing names, types and connections in templates."""
    return quality.count_missing_names(
        parse_templates(read_submissions(spark, data_dir))
    )
