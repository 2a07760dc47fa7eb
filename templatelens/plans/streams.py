"""Jobs that read their input tables as file streams.

Each job processes the available files and returns its output table. A rerun with the same
``output_dir`` processes only new files. With a trigger ``interval`` such as ``"1 minute"``, the job
keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from templatelens.sources.store import Store
from templatelens.sources.tables import stream_table
from templatelens.streaming import linked_parts, profiles, replication, templates
from templatelens.streaming.runner import StreamRunner


def stream_template_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append the resources of incoming templates to a table, each exactly once."""
    runner = StreamRunner(Store(spark, output_dir), interval)
    return templates.import_resources(
        stream_table(spark, data_dir, "factory_templates"), runner
    )


def stream_linked_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Import multi-part exports incrementally, reassembling a set whenever a new part arrives."""
    runner = StreamRunner(Store(spark, output_dir), interval)
    return linked_parts.import_arriving_files(data_dir, runner)


def stream_latest_templates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each factory's latest valid and latest importable template, in any arrival order."""
    runner = StreamRunner(Store(spark, output_dir), interval)
    return templates.track_latest(
        stream_table(spark, data_dir, "factory_templates"), runner
    )


def stream_profile_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the daily totals of exported profiles, deduplicating the input lines."""
    runner = StreamRunner(Store(spark, output_dir), interval)
    return profiles.import_daily_totals(
        stream_table(spark, data_dir, "profile_lines"), runner
    )


def stream_daily_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Reconcile the daily counts of both warehouses as rows arrive on either side."""
    runner = StreamRunner(Store(spark, output_dir), interval)
    return profiles.reconcile_daily(*_rows(spark, data_dir), runner)


def stream_unreplicated_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag rows that were not replicated from the old warehouse to the new one within 24 hours."""
    runner = StreamRunner(Store(spark, output_dir), interval)
    return replication.flag_unreplicated(*_rows(spark, data_dir), runner)


def _rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [stream_table(spark, data_dir, name) for name in ("left_rows", "right_rows")]
