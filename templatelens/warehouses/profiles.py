"""Compute and compare date profiles: row counts per value of a date column.

Only counts are shuffled. Each task pre-aggregates its rows and the shuffle key includes both the
value and the table, so neither a large table nor a frequent value causes skew.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import literal, alias_expressions
from templatelens.functions.times import round_to_millis
from templatelens.operators.joins import Lookup
from templatelens.sources.profile_exports import COLUMN_KEY
from templatelens.warehouses.catalogs import MISSING_LEFT, MISSING_RIGHT
from templatelens.warehouses.rows import date_cells
from templatelens.warehouses.typed_tables import date_cells_expr, get_date_columns

# The columns that hold a profile's value at each grain.
BY_TIMESTAMP = "column_value"
BY_DAY = "value_day"

_LEFT_NAMESPACE = {"left_schema": "table_schema"}
_RIGHT_NAMESPACE = {"right_catalog": "table_catalog", "right_schema": "table_schema"}


def profile_rows(
    rows: DataFrame,
    targets: DataFrame,
    grain: str = BY_TIMESTAMP,
    targets_are_stored: bool = False,
) -> DataFrame:
    """Profile the columns in ``targets`` in a single scan of rows labelled with their side.

    Values are rounded to milliseconds, and nulls form their own group. If the targets can be
    broadcast, they filter the cells before aggregation; otherwise they are joined to the counts.
    """
    # The left side has no catalog, and a null join key would never match.
    catalog_key = "coalesce(table_catalog, '') AS catalog_key"
    target_lookup = Lookup(
        targets.selectExpr("* EXCEPT (table_catalog)", catalog_key),
        on=["side", "catalog_key", "table_schema", "table_name", "column_name"],
        is_stored=targets_are_stored,
    )
    rounded = round_to_millis("cell_value")
    value_expr = f"date({rounded})" if grain == BY_DAY else rounded
    cells = date_cells(rows).selectExpr(*COLUMN_KEY, catalog_key, "cell_value")

    def count_by_value(df: DataFrame) -> DataFrame:
        groups = df.groupBy(
            *df.drop("cell_value").columns, F.expr(value_expr).alias(grain)
        )
        return groups.agg(F.count("*").alias("row_count"))

    if target_lookup.is_broadcast:
        counts = count_by_value(target_lookup.join(cells, spread_by="cell_value"))
    else:
        counts = target_lookup.join(count_by_value(cells), spread_by=grain)
    return counts.select(*COLUMN_KEY, grain, "is_best", "row_count")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every date or time column in the schemas of the given typed tables.

    Each table is scanned once, regardless of how many such columns it has. ``table_rows`` is its
    row count, which columnar formats provide from file footers. Timestamps are reported in UTC.
    """
    profiles = [
        table.selectExpr(f"inline({date_cells_expr(table)})")
        .groupBy(
            "column_name", F.expr(round_to_millis("cell_value")).alias(BY_TIMESTAMP)
        )
        .agg(F.count("*").alias("row_count"))
        .selectExpr(
            f"{literal(name)} AS table_name", "*", f"{table.count()}L AS table_rows"
        )
        for name, table in tables.items()
        if get_date_columns(table)
    ]
    if not profiles:
        raise ValueError("none of the tables has a date or time column")
    return reduce(DataFrame.unionByName, profiles)


def sum_counts(profile: DataFrame, grain: str) -> DataFrame:
    """Aggregate a timestamp-level profile to one row per column and value at ``grain``.

    A sum that overflows 64 bits is null, so that one bad export cannot fail the whole job.
    """
    value_expr = f"date({BY_TIMESTAMP})" if grain == BY_DAY else BY_TIMESTAMP
    return profile.groupBy(*COLUMN_KEY, F.expr(value_expr).alias(grain)).agg(
        F.count("*").alias("profile_rows"), F.try_sum("row_count").alias("row_count")
    )


def compute_column_totals(profile: DataFrame) -> DataFrame:
    """Compute each profiled column's totals and value range, to check that an export is complete.

    A total that overflows 64 bits is null.
    """
    agg_exprs = alias_expressions(
        profile_rows="count(*)",
        total_rows="try_sum(row_count)",
        null_rows="try_sum(IF(column_value IS NULL, row_count, 0))",
        min_value="min(column_value)",
        max_value="max(column_value)",
    )
    return profile.groupBy(*COLUMN_KEY).agg(*map(F.expr, agg_exprs))


def compare_sides(profile: DataFrame, grain: str) -> DataFrame:
    """Compare the left and right row counts for each value with a full outer join.

    ``profile`` has one row per column and value, and is read once for each side. Tables are matched
    by name only, so one that exists in several schemas is compared with each counterpart.
    """
    join_keys = ["table_name", "column_name", "value"]

    def select_side(side: str, namespace: dict[str, str]) -> DataFrame:
        # Wrap the value in a struct to make the join null-safe.
        return profile.filter(f"side = '{side}'").selectExpr(
            "table_name",
            "column_name",
            f"struct({grain}) AS value",
            *alias_expressions(**namespace),
            f"row_count AS {side}_count",
            f"true AS is_{side}",
        )

    missing_expr, abs_diff_expr = count_diff_columns("is_left", "is_right")
    return (
        select_side("left", _LEFT_NAMESPACE)
        .join(select_side("right", _RIGHT_NAMESPACE), join_keys, "full")
        .selectExpr("*", f"value.{grain}")
        .selectExpr(
            *comparison_key(grain),
            missing_expr,
            "left_count",
            "right_count",
            abs_diff_expr,
        )
    )


def comparison_key(grain: str) -> list[str]:
    """Return the key columns of the :func:`compare_sides` result."""
    return ["table_name", "column_name", grain, *_LEFT_NAMESPACE, *_RIGHT_NAMESPACE]


def count_diff_columns(
    left_marker: str = "left_count", right_marker: str = "right_count"
) -> list[str]:
    """Build the ``missing`` and ``abs_diff`` expressions over ``left_count`` and ``right_count``.

    ``left_marker`` and ``right_marker`` must be null exactly where that side is absent.
    """
    return alias_expressions(
        missing=f"""CASE
            WHEN {left_marker} IS NULL THEN {literal(MISSING_LEFT)}
            WHEN {right_marker} IS NULL THEN {literal(MISSING_RIGHT)} END""",
        abs_diff=f"abs(IF({left_marker} IS NULL, 0, left_count) - IF({right_marker} IS NULL, 0, right_count))",
    )
