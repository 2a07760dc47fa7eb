"""Validate the row counts reported by each warehouse against the actual counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.text import matches
from templatelens.warehouses.catalogs import (
    LEFT_TABLE_KEY,
    RIGHT_TABLE_KEY,
    with_join_keys,
)


def object_row_counts(objects: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return each left object with its row count from partition statistics, or null if absent.

    Only the heap or clustered index is counted, since other indexes duplicate the same rows.
    """
    row_counts = (
        partitions.filter("index_id <= 1")
        .groupBy("object_id")
        .agg(F.sum("row_count").alias("row_count"))
    )
    return objects.join(row_counts, "object_id", "left").select(
        "object_id",
        "schema_name",
        "object_name",
        "parent_object_id",
        "object_type",
        "type_desc",
        "row_count",
        "create_date",
        "modify_date",
    )


def stale_row_counts(
    left_objects: DataFrame,
    left_rows: DataFrame,
    right_tables: DataFrame,
    right_rows: DataFrame,
) -> DataFrame:
    """Find tables on either side whose reported row count is missing or incorrect.

    ``left_objects`` comes from :func:`object_row_counts`. Views store no rows and are excluded.
    """
    left_tables = left_objects.filter(matches("trim(object_type)", "U")).selectExpr(
        "'left' AS side",
        "CAST(NULL AS STRING) AS table_catalog",
        "schema_name AS table_schema",
        "object_name AS table_name",
        "row_count",
    )
    right_base_tables = right_tables.filter(
        f"NOT {matches('table_type', 'VIEW')}"
    ).selectExpr("'right' AS side", *left_tables.columns[1:])
    return _find_stale_tables(left_tables, left_rows, LEFT_TABLE_KEY).union(
        _find_stale_tables(right_base_tables, right_rows, RIGHT_TABLE_KEY)
    )


def _find_stale_tables(
    tables: DataFrame, rows: DataFrame, join_keys: list[str]
) -> DataFrame:
    exact_counts = (
        with_join_keys(rows).groupBy(*join_keys).agg(F.count("*").alias("exact_rows"))
    )
    return (
        with_join_keys(tables)
        .join(exact_counts, join_keys, "left")
        .selectExpr(*tables.columns, "coalesce(exact_rows, 0) AS exact_rows")
        .withColumnRenamed("row_count", "reported_rows")
        .filter("NOT (reported_rows <=> exact_rows)")
    )
