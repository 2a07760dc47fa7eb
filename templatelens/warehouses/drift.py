"""Detect schema drift: columns that the migration dropped, added or altered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.arrays import deduplicate_consecutive
from templatelens.functions.sql import alias_expressions, struct
from templatelens.functions.text import fold, matches
from templatelens.warehouses.catalogs import (
    LEFT_TABLE_KEY,
    RIGHT_TABLE_KEY,
    Catalog,
    with_join_keys,
    get_left_user_tables,
    get_right_user_tables,
)
from templatelens.warehouses.date_columns import LEFT_DATE_TYPES, RIGHT_DATE_TYPES


def column_drift(left: Catalog, right: Catalog) -> DataFrame:
    """Return the most severe ``issue`` for each drifted column in each pair of same-named tables.

    Each table's columns are collected into one map, so the join has a row per table, not per column.
    """
    left_tables = get_left_user_tables(left.tables).join(
        _build_column_maps(left.columns, LEFT_TABLE_KEY), LEFT_TABLE_KEY
    )
    right_tables = get_right_user_tables(right.tables).join(
        _build_column_maps(right.columns, RIGHT_TABLE_KEY), RIGHT_TABLE_KEY
    )
    column_pairs = (
        "map_zip_with(old_columns, columns, (name, old, new) -> struct(name, old, new))"
    )
    issue = f"""CASE
        WHEN new IS NULL THEN 'left_only'
        WHEN old IS NULL THEN 'right_only'
        WHEN {matches("old.type", *LEFT_DATE_TYPES)}
            AND NOT {matches("new.type", *RIGHT_DATE_TYPES)} THEN 'date_lost'
        WHEN new.length > 0 AND new.length < old.length THEN 'shorter'
        WHEN old.nullable <> new.nullable THEN 'nullability'
        END"""
    return (
        right_tables.join(
            left_tables.selectExpr("table_key", "object_id", "columns AS old_columns"),
            "table_key",
        )
        .selectExpr(
            "* EXCEPT (old_columns, columns)", f"inline(map_values({column_pairs}))"
        )
        .selectExpr(
            *alias_expressions(
                right_catalog="table_catalog",
                right_schema="table_schema",
                table_name="table_name",
                left_object_id="object_id",
                column_name="name",
                issue=issue,
                left_type="old.type",
                right_type="new.type",
                left_length="old.length",
                right_length="new.length",
            )
        )
        .filter("issue IS NOT NULL")
    )


def _build_column_maps(columns: DataFrame, key_columns: list[str]) -> DataFrame:
    """Map each table's normalized column names to definitions, keeping the first of any duplicates."""
    definition = struct(
        position="ordinal_position",
        type="data_type",
        length="character_maximum_length",
        nullable=fold("is_nullable"),
    )
    sorted_entries = (
        f"sort_array(collect_list({struct(name='column_key', definition=definition)}))"
    )
    column_map = f"map_from_entries({deduplicate_consecutive(sorted_entries, lambda column: f'{column}.name')})"
    return (
        with_join_keys(columns)
        .groupBy(*key_columns)
        .agg(F.expr(column_map).alias("columns"))
    )
