"""Jobs that reconcile row counts by date between the warehouses and trace the mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from templatelens.plans._inputs import current, tables, read_warehouse
from templatelens.plans.factory_analysis import table_lineage_edges
from templatelens.session import new_staging_path, run_concurrently
from templatelens.sources import profile_exports
from templatelens.sources.store import Store
from templatelens.sources.tables import read_table
from templatelens.templates.lineage import COPY_KINDS, copy_lineage
from templatelens.warehouses import (
    export_audit,
    impact,
    imports,
    profiles,
    reconciliation,
    signoff,
)
from templatelens.warehouses.catalogs import Warehouse, find_matched_names
from templatelens.warehouses.date_columns import profile_targets
from templatelens.warehouses.rows import union_sides


def reconcile_warehouses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match tables, select their date columns and compare daily row counts between warehouses."""
    return reconciliation.reconcile(
        *_read_warehouses(spark, data_dir), Store(spark, output_dir)
    )


def reconcile_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts at millisecond grain, which also exposes shifted or truncated times."""
    return reconciliation.compare_best_columns(
        *_read_warehouses(spark, data_dir), profiles.BY_TIMESTAMP
    )


def reconcile_all_date_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the warehouses on every common date column and report a status per column."""
    store = Store(spark, output_dir)
    return reconciliation.reconcile_all_columns(
        *_read_warehouses(spark, data_dir), store
    )


def migration_signoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sign-off status per old table, combining the catalog, column, date and row checks."""
    return signoff.sign_off(
        *_read_warehouses(spark, data_dir), Store(spark, output_dir)
    )


def reconcile_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write table lists and profiles in the warehouse export formats, then reconcile the files."""
    export_dir = new_staging_path(spark)
    lines, left, right = tables(
        spark, data_dir, "profile_lines", "left_objects", "right_tables"
    )
    run_concurrently(
        spark,
        lambda: profile_exports.write_files(
            lines, f"{export_dir}/{export_audit.PROFILES}"
        ),
        lambda: imports.export_catalogs(
            {"left_objects": left}, export_dir, line_end="\r\n"
        ),
        lambda: imports.export_catalogs({"right_tables": right}, export_dir),
    )
    return reconcile_export_folder(spark, export_dir, output_dir)


def reconcile_export_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile from a directory of CSV exports and audit every line of every profile file."""
    return export_audit.reconcile_folder(data_dir, Store(spark, output_dir))


def profile_date_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the row counts per value of every common date column, one table per warehouse."""
    left, right = _read_warehouses(spark, data_dir)
    profile = profiles.profile_rows(
        union_sides(left.rows, right.rows), profile_targets(left, right)
    )
    return reconciliation.publish_side_profiles(
        profile, Store(spark, output_dir), check_keys=False
    )


def profile_typed_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("orders", "lineitem", "events"),
) -> DataFrame:
    """Profile all date columns of typed tables with arbitrary schemas into a single DataFrame."""
    return profiles.profile_tables(dict(zip(names, tables(spark, data_dir, *names))))


def import_profile_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the exported date profiles, and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "profile_lines")
    return imports.import_profiles(lines, Store(spark, output_dir))


def profile_export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column totals of the exported profiles to check that each export is complete."""
    return profiles.compute_column_totals(_read_exported_profiles(spark, data_dir))


def compare_profiles_by_timestamp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a comparison of the exported profiles at millisecond grain."""
    store = Store(spark, output_dir)
    return _compare_exports(
        store, data_dir, "exports_by_timestamp", profiles.BY_TIMESTAMP
    )


def compare_profiles_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a comparison of the exported profiles at daily grain, which ignores intraday shifts."""
    return _compare_exports(
        Store(spark, output_dir), data_dir, "exports_by_day", profiles.BY_DAY
    )


def reload_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the days with row count mismatches into date ranges to reload."""
    return reconciliation.reload_ranges(_compare_by_day(spark, data_dir))


def mismatch_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the copy activities and active triggers that load tables with row count mismatches."""
    mismatches = reconciliation.find_mismatching_tables(
        _compare_by_day(spark, data_dir)
    )
    return impact.find_mismatch_loaders(
        mismatches, copy_lineage(current(spark, data_dir, *COPY_KINDS))
    )


def mismatch_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables downstream of row count mismatches, each with its nearest upstream mismatch."""
    mismatches = reconciliation.find_mismatching_tables(
        _compare_by_day(spark, data_dir)
    )
    return impact.find_downstream_tables(
        mismatches, table_lineage_edges(spark, data_dir)
    )


def _read_warehouses(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Warehouse]:
    return read_warehouse(spark, data_dir, "left"), read_warehouse(
        spark, data_dir, "right"
    )


def _compare_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.compare_best_columns(*_read_warehouses(spark, data_dir))


def _read_exported_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "profile_lines")
    return profile_exports.get_distinct_valid_rows(profile_exports.parse_lines(lines))


def _compare_exports(store: Store, data_dir: str, name: str, grain: str) -> DataFrame:
    matched_names = find_matched_names(
        *tables(store.spark, data_dir, "left_objects", "right_tables")
    )
    comparison = reconciliation.compare_exports(
        _read_exported_profiles(store.spark, data_dir), matched_names, grain
    )
    return store.publish(name, comparison, profiles.comparison_key(grain))
