"""Import warehouse catalogs and date profiles from CSV exports."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.operators.keys import repeated_keys
from templatelens.session import cached, run_concurrently
from templatelens.sources import profile_exports
from templatelens.sources.csv_exports import read_csv, write_csv
from templatelens.sources.store import Store
from templatelens.sources.tables import SCHEMAS
from templatelens.warehouses.catalogs import RIGHT_TABLE_KEY, with_join_keys
from templatelens.warehouses.reconciliation import publish_side_profiles

# The key columns of each catalog table.
CATALOG_KEYS = {
    "right_tables": ("table_catalog", "table_schema", "table_name"),
    "right_columns": ("table_catalog", "table_schema", "table_name", "column_name"),
    "left_objects": ("schema_name", "object_name"),
    "left_columns": ("table_schema", "table_name", "column_name"),
}


def export_catalogs(
    tables: Mapping[str, DataFrame], folder: str, line_end: str = "\n"
) -> None:
    """Export catalog tables as CSV to a new folder, splitting right-side tables by database."""

    def export_table(name: str) -> None:
        partition_column = "table_catalog" if name.startswith("right") else None
        write_csv(tables[name], f"{folder}/{name}", partition_column, line_end)

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(spark, *(partial(export_table, name) for name in tables))


def import_catalogs(
    folder: str, store: Store, table_names: Collection[str] = tuple(CATALOG_KEYS)
) -> dict[str, DataFrame]:
    """Overwrite the typed catalog tables from all CSV files under ``<folder>/<table name>``.

    A malformed record fails the import. Duplicate names and column positions are reported.
    """

    def import_table(name: str) -> DataFrame:
        key = CATALOG_KEYS[name]
        table = store.publish(
            name, read_csv(store.spark, f"{folder}/{name}", SCHEMAS[name]), key
        )
        if "ordinal_position" in table.columns:
            duplicate_positions = repeated_keys(table, [*key[:-1], "ordinal_position"])
            store.report(f"{name}_repeated_positions", duplicate_positions)
        return table

    tables = run_concurrently(
        store.spark, *(partial(import_table, name) for name in table_names)
    )
    return dict(zip(table_names, tables))


def describe_tables(right_tables: DataFrame, right_columns: DataFrame) -> DataFrame:
    """Return each right-side table's metadata with its total and commented column counts."""
    agg_exprs = alias_expressions(
        column_count="count(*)", commented_columns="count(column_comment)"
    )
    column_counts = (
        with_join_keys(right_columns)
        .groupBy(*RIGHT_TABLE_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    return (
        with_join_keys(right_tables)
        .join(column_counts, RIGHT_TABLE_KEY, "left")
        .fillna(0, ["column_count", "commented_columns"])
        .select(
            *CATALOG_KEYS["right_tables"],
            "table_owner",
            "table_type",
            "row_count",
            "size_bytes",
            "created",
            "last_altered",
            "table_comment",
            "column_count",
            "commented_columns",
        )
    )


def import_profiles(lines: DataFrame, store: Store) -> DataFrame:
    """Parse exported profile lines and store them with :func:`publish_profiles`."""
    with cached(profile_exports.parse_lines(lines)) as parsed_lines:
        return publish_profiles(parsed_lines, store)


def publish_profiles(parsed_lines: DataFrame, store: Store) -> DataFrame:
    """Store the distinct valid rows per side, and the invalid lines in ``quarantined_lines``."""
    store.report(
        "quarantined_lines", profile_exports.get_invalid_lines(parsed_lines).distinct()
    )
    return publish_side_profiles(
        profile_exports.get_distinct_valid_rows(parsed_lines), store
    )
