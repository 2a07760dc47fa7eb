"""Jobs that import and compare the table and column metadata of the two warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from templatelens.plans._inputs import read_catalog, tables, read_warehouse
from templatelens.session import new_staging_path
from templatelens.sources import csv_deliveries, csv_records, files, untyped_csv
from templatelens.sources.store import Store
from templatelens.sources.tables import read_table
from templatelens.warehouses import (
    catalogs,
    date_columns,
    drift,
    imports,
    matching,
    statistics,
)


def import_catalog_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both catalogs to CSV and reimport them to verify that the round trip is lossless."""
    export_dir = new_staging_path(spark)
    catalog_tables = {
        name: read_table(spark, data_dir, name) for name in imports.CATALOG_KEYS
    }
    imports.export_catalogs(catalog_tables, export_dir)
    return import_catalog_files(spark, export_dir, output_dir)


def import_catalog_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import catalog CSV exports into typed tables and describe the new warehouse's tables."""
    imported = imports.import_catalogs(data_dir, Store(spark, output_dir))
    return imports.describe_tables(imported["right_tables"], imported["right_columns"])


def import_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Import and describe one table per CSV file or subdirectory, inferring the narrowest types."""
    return untyped_csv.import_folder(
        data_dir, Store(spark, output_dir), delimiter, quote
    )


def import_delivery_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Load each new CSV ``<table>/<delivery>`` into its typed table and report schema changes."""
    return csv_deliveries.import_deliveries(
        data_dir, Store(spark, output_dir), delimiter, quote
    )


def check_csv_folder(
    spark: SparkSession, data_dir: str, delimiter: str = ",", quote: str = '"'
) -> DataFrame:
    """List every malformed CSV record under a directory, with its line and error reason."""
    records = csv_records.read_records(
        spark, data_dir, csv_records.Dialect(delimiter, quote)
    )
    relative_path = F.expr(files.relative_path_expr(spark, data_dir, "file"))
    return csv_records.find_malformed_records(records).withColumn("file", relative_path)


def object_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the old warehouse with the row count from its statistics."""
    return statistics.object_row_counts(
        *tables(spark, data_dir, "left_objects", "left_partitions")
    )


def stale_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables in either warehouse whose statistics differ from the exact row count."""
    input_dfs = tables(spark, data_dir, "left_rows", "right_tables", "right_rows")
    return statistics.stale_row_counts(object_row_counts(spark, data_dir), *input_dfs)


def clean_table_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of old tables and views with exact row counts, and report duplicate names."""
    table_list = catalogs.list_tables(
        *tables(spark, data_dir, "left_objects", "left_rows")
    )
    return Store(spark, output_dir).publish(
        "table_list", table_list, ["schema_name", "object_name"]
    )


def table_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined inventory of both warehouses' tables, with their columns and sizes."""
    left = read_catalog(spark, data_dir, "left")
    right = read_catalog(spark, data_dir, "right")
    return catalogs.build_table_inventory(left, right)


def column_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the full data type of every column in the old warehouse."""
    return catalogs.column_definitions(read_table(spark, data_dir, "left_columns"))


def compare_catalogs_by_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each new table beside the old table of the same schema and name."""
    left = read_warehouse(spark, data_dir, "left")
    right = read_catalog(spark, data_dir, "right")
    comparison = catalogs.compare_by_schema(left, right)
    return Store(spark, output_dir).publish(
        "tables_by_schema", comparison, catalogs.PAIR_KEY
    )


def compare_catalogs_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each new table to all old tables with the same name, and write the result."""
    left = read_warehouse(spark, data_dir, "left")
    right = read_catalog(spark, data_dir, "right")
    comparison = catalogs.compare_by_name(left, right)
    return Store(spark, output_dir).publish(
        "tables_by_name", comparison, catalogs.PAIR_KEY
    )


def unmigrated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old tables and views with no matching name in the new warehouse."""
    right_tables = read_table(spark, data_dir, "right_tables")
    return catalogs.find_unmigrated_tables(
        read_warehouse(spark, data_dir, "left"), right_tables
    )


def common_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date columns common to both warehouses and flag the preferred one per table."""
    return date_columns.common_date_columns(*_columns(spark, data_dir))


def date_column_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of each matched table's reconciliation date column and its alternatives."""
    left = read_warehouse(spark, data_dir, "left")
    right = read_catalog(spark, data_dir, "right")
    report = date_columns.build_date_column_report(left, right)
    return Store(spark, output_dir).publish("date_column_report", report)


def date_column_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of date columns on which each pair of matched tables can be reconciled."""
    left = read_warehouse(spark, data_dir, "left")
    right = read_catalog(spark, data_dir, "right")
    pairs = date_columns.date_column_pairs(left, right)
    return Store(spark, output_dir).publish("date_column_pairs", pairs)


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in matched tables: dropped, added or weakened column definitions."""
    return drift.column_drift(
        read_catalog(spark, data_dir, "left"), read_catalog(spark, data_dir, "right")
    )


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely renames among unmatched tables, based on column overlap."""
    return matching.find_rename_candidates(*_columns(spark, data_dir))


def learn_table_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a table matching model on labeled reviews, save it and score all pairs."""
    reviews = read_table(spark, data_dir, "match_reviews")
    return matching.train_match_model(
        reviews, *_columns(spark, data_dir), Store(spark, output_dir)
    )


def _columns(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return tables(spark, data_dir, "left_columns", "right_columns")
