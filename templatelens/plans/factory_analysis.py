"""Jobs that analyze lineage, dependencies and schedules in the current factory templates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from templatelens.plans._inputs import (
    SOURCES,
    current,
    read_valid_templates,
    read_submissions,
    tables,
)
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store
from templatelens.sources.tables import read_table
from templatelens.templates import (
    activity_schedule,
    dependencies,
    lineage,
    sql_lineage,
    stored_analysis,
    table_targets,
    triggers,
)
from templatelens.templates.column_lineage import extract_column_links, trace_lineage
from templatelens.templates.documents import (
    DATAFLOWS,
    DATASETS,
    KINDS,
    LINKED_SERVICES,
    TRIGGERS,
    WORKFLOWS,
)
from templatelens.templates.dynamic_targets import resolve_targets
from templatelens.templates.importer import TemplateImporter
from templatelens.templates.run_calendar import MIN_PLACEHOLDER_DATE, build_run_calendar
from templatelens.warehouses.catalogs import list_known_tables


def new_warehouse_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the linked services that connect to the new warehouse, with their dataset counts."""
    return lineage.new_warehouse_services(
        current(spark, data_dir, LINKED_SERVICES, DATASETS)
    )


def dataflow_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lineage of each data flow step: its table, calling workflows and their triggers."""
    lineage_df = lineage.dataflow_lineage(
        lineage.make_table_loader(current(spark, data_dir, *KINDS))
    )
    return Store(spark, output_dir).publish("dataflow_lineage", lineage_df)


def copy_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each copy activity's source-to-sink lineage and triggers, plus a sorted report."""
    store = Store(spark, output_dir)
    lineage_df = lineage.copy_lineage(current(spark, data_dir, *lineage.COPY_KINDS))
    published_df = store.publish("copy_lineage", lineage_df)
    store.publish("copy_report", lineage.build_copy_report(published_df))
    return published_df


def copy_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered report of each factory's copy activities, new warehouse loads first."""
    return lineage.build_copy_report(
        lineage.copy_lineage(current(spark, data_dir, *lineage.COPY_KINDS))
    )


def copy_file_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each copy activity's container, folder and file, with the opposite source or sink."""
    lineage_df = lineage.copy_file_lineage(
        current(spark, data_dir, WORKFLOWS, DATASETS)
    )
    return Store(spark, output_dir).publish("copy_file_lineage", lineage_df)


def analyze_imported_templates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the templates into ``import/``, then write their analysis to ``analysis/``."""
    base_dir = Store(spark, output_dir).folder
    TemplateImporter(Store(spark, f"{base_dir}/import")).run(
        read_submissions(spark, data_dir)
    )
    return analyze_import(spark, f"{base_dir}/import", f"{base_dir}/analysis")


def analyze_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lineage and latest changes of an earlier import, and summarize them per factory."""
    importer = TemplateImporter(Store(spark, data_dir))
    return stored_analysis.analyze(importer, Store(spark, output_dir))


def check_dataset_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that reference a missing table or can be migrated to the new warehouse."""
    templates = current(spark, data_dir, DATASETS, LINKED_SERVICES)
    return table_targets.check_datasets(templates, _read_known_tables(spark, data_dir))


def table_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table-level lineage graph across all factories."""
    return lineage.build_table_edges(
        current(spark, data_dir, WORKFLOWS, DATAFLOWS, DATASETS)
    )


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every copied column to all of its upstream columns across all factories."""
    templates = current(spark, data_dir, WORKFLOWS, DATASETS, LINKED_SERVICES)
    return trace_lineage(
        extract_column_links(
            templates, *tables(spark, data_dir, "left_columns", "right_columns")
        )
    )


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that are connected by lineage and should therefore be migrated together."""
    return lineage.migration_groups(table_lineage_edges(spark, data_dir))


def sql_table_references(
    spark: SparkSession, data_dir: str, source: str = "factory"
) -> DataFrame:
    """Find the tables that embedded SQL reads and writes, and look them up in both catalogs."""
    references = sql_lineage.extract_table_references(
        current(spark, data_dir, WORKFLOWS, source=source)
    )
    named_references = references.filter("table_name IS NOT NULL")
    return sql_lineage.with_catalog_matches(
        named_references, _read_known_tables(spark, data_dir)
    )


def resolve_dynamic_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve parameterized datasets to tables using parameter values from stages and triggers."""

    def resolve_for(source: str) -> DataFrame:
        parameter_files = read_table(spark, data_dir, SOURCES[source])
        targets = resolve_targets(
            current(spark, data_dir, source=source), parameter_files
        )
        return targets.selectExpr(f"'{source}' AS template_source", "*")

    return DataFrame.union(
        *run_concurrently(spark, *(partial(resolve_for, s) for s in SOURCES))
    )


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's readers and writers, via datasets or SQL, and find unused tables."""

    def get_usage(source: str) -> tuple[DataFrame, DataFrame]:
        templates = current(spark, data_dir, source=source)
        parameter_files = read_table(spark, data_dir, SOURCES[source])
        return resolve_targets(
            templates, parameter_files
        ), sql_lineage.extract_table_references(templates)

    usage = dict(
        zip(SOURCES, run_concurrently(spark, *(partial(get_usage, s) for s in SOURCES)))
    )
    return table_targets.table_usage(usage, _read_known_tables(spark, data_dir))


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive dependencies of each resource."""
    return dependencies.dependency_closure(current(spark, data_dir))


def deployment_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort resources into waves, so that each is deployed after its dependencies."""
    return dependencies.deployment_waves(current(spark, data_dir))


def unused_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resources that no active trigger depends on."""
    return dependencies.unused_resources(current(spark, data_dir))


def trigger_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workflows that each trigger runs, directly or through nested calls."""
    return dependencies.trigger_reach(current(spark, data_dir, TRIGGERS, WORKFLOWS))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependencies on missing resources, and the last template that defined each resource."""
    return dependencies.dangling_references(read_valid_templates(spark, data_dir))


def activity_critical_path(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each activity's worst-case start and slack, and write ``activity_dependencies``."""
    activities = stage(
        activity_schedule.extract_workflow_activities(
            current(spark, data_dir, WORKFLOWS)
        )
    )
    dependency_entries = activity_schedule.list_dependency_entries(activities)
    Store(spark, output_dir).publish("activity_dependencies", dependency_entries)
    return activity_schedule.compute_critical_paths(activities)


def schedule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load from active triggers by time of day, to identify peaks."""
    return triggers.schedule_load(current(spark, data_dir, TRIGGERS))


def trigger_run_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    days: int = 7,
    source: str = "factory",
    exported_before: date = MIN_PLACEHOLDER_DATE,
) -> DataFrame:
    """List every trigger's runs in UTC, by default for the week after the latest valid export."""
    templates = current(spark, data_dir, TRIGGERS, source=source)
    return build_run_calendar(templates, first_day, days, exported_before)


def _read_known_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_known_tables(*tables(spark, data_dir, "left_objects", "right_tables"))
