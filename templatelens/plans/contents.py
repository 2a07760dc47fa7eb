"""Jobs that profile and compare the row-level data of the two warehouses."""

from pyspark.sql import DataFrame, SparkSession

from templatelens.plans._inputs import tables
from templatelens.sources.store import Store
from templatelens.sources.tables import read_table
from templatelens.warehouses import (
    contents,
    range_digests,
    renamed_columns,
    sketches,
    time_shifts,
    trends,
)


def warehouse_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cell-level differences by row key between tables with the same name."""
    return contents.find_row_differences(*_rows(spark, data_dir))


def warehouse_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, changed and unchanged keys of each table whose contents differ."""
    return contents.summarize_differences(*_rows(spark, data_dir))


def compare_range_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    widths: tuple[int, ...] = range_digests.RANGE_WIDTHS,
) -> DataFrame:
    """Write each warehouse's key range digests and find mismatches using only those digests."""
    store = Store(spark, output_dir)
    range_digests.publish_digests(*_rows(spark, data_dir), store, widths)
    return range_digests.compare_stored(store)


def compare_stored_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the key ranges in which the stored ``left_digests`` and ``right_digests`` differ."""
    return range_digests.compare_stored(Store(spark, data_dir))


def detect_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time zone shift and precision loss that best explain a date column's mismatches."""
    return time_shifts.find_best_shifts(*_rows(spark, data_dir))


def match_renamed_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match date columns that exist in only one warehouse, based on value similarity."""
    return renamed_columns.match_renamed_columns(*_rows(spark, data_dir))


def discover_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal unique column combinations (candidate keys) of each table."""
    return contents.discover_keys(*_rows(spark, data_dir))


def duplicate_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in every table of both warehouses."""
    return contents.find_key_violations(*_rows(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each date column's cardinality to predict the size of its profile."""
    return sketches.estimate_column_cardinality(*_rows(spark, data_dir))


def approx_date_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each date column's quantiles to detect shifted or truncated history."""
    return sketches.estimate_date_quantiles(*_rows(spark, data_dir))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each table's keys exist in both warehouses."""
    return sketches.estimate_key_overlap(*_rows(spark, data_dir))


def learn_load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each old table's daily volume, forecast the next day and count outliers."""
    return trends.fit_load_trends(read_table(spark, data_dir, "left_rows"))


def _rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return tables(spark, data_dir, "left_rows", "right_rows")
