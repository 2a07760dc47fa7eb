"""Suggest which date columns were renamed, based on the similarity of their value distributions.

Reconciliation skips date columns that exist in only one warehouse. Within each table, such columns
are compared by the Kolmogorov-Smirnov distance between their date distributions, and then matched
one-to-one. Rows are first aggregated to daily counts, so the cost per pair is bounded by the number
of distinct days. Distances are kept as exact fractions until they are reported.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.functions.text import fold
from templatelens.operators.assignment import find_max_weight_matching
from templatelens.session import stage
from templatelens.warehouses.rows import union_sides

MAX_DISTANCE = Fraction(1, 2)

_PAIR_KEY = ["table_name", "left_column", "right_column"]


def match_renamed_columns(
    left_rows: DataFrame, right_rows: DataFrame, max_distance: Fraction = MAX_DISTANCE
) -> DataFrame:
    """Return one row per matched pair of candidates, and one per unmatched candidate.

    A candidate is a date column that has a non-null value, belongs to a table with rows on both
    sides, and appears in no date cell on the other side. Matched pairs have a distance below
    ``max_distance``, and the matching maximizes their total margin below it. Ties are broken by
    ascending column name.
    """
    cells = union_sides(left_rows, right_rows).selectExpr(
        "*", "inline_outer(date_cells)"
    )
    key_exprs = alias_expressions(
        column_name=fold("column_name"), day="date(cell_value)"
    )
    daily_counts = stage(
        cells.groupBy("table_name", "side", *map(F.expr, key_exprs)).count()
    )
    candidates = stage(_find_candidates(daily_counts))
    weight_exprs = alias_expressions(
        numerator=f"{max_distance.numerator} * scale - {max_distance.denominator} * gap",
        denominator="scale",
        distance="double(gap) / double(scale)",
    )
    eligible_pairs = (
        _distances(daily_counts, candidates)
        .selectExpr(*_PAIR_KEY, *weight_exprs)
        .filter("numerator > 0")
    )
    matched_pairs = find_max_weight_matching(
        eligible_pairs, ["table_name"], "left_column", "right_column"
    )
    return (
        matched_pairs.join(
            _select_side(candidates, "left"), ["table_name", "left_column"], "full"
        )
        .join(_select_side(candidates, "right"), ["table_name", "right_column"], "full")
        .select(*_PAIR_KEY, "left_values", "right_values", "distance")
    )


def _find_candidates(daily_counts: DataFrame) -> DataFrame:
    agg_exprs = alias_expressions(
        side="min(side)",
        last_side="max(side)",
        n_values="sum(IF(day IS NULL, 0, count))",
    )
    table_window = "OVER (PARTITION BY table_name)"
    return (
        daily_counts.groupBy("table_name", "column_name")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"min(side) {table_window} < max(last_side) {table_window} AS is_compared",
        )
        .filter(
            "is_compared AND side = last_side AND column_name IS NOT NULL AND n_values > 0"
        )
    )


def _select_side(candidates: DataFrame, side: str) -> DataFrame:
    return candidates.filter(f"side = '{side}'").selectExpr(
        "table_name", f"column_name AS {side}_column", f"n_values AS {side}_values"
    )


def _distances(daily_counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the KS distance, as ``gap / scale``, for each left-right candidate pair in a table.

    Each left value adds the number of right values to a running sum, and each right value subtracts
    the number of left values. ``gap`` is the maximum absolute value of the sum at the end of a day.
    """
    pairs = _select_side(candidates, "left").join(
        _select_side(candidates, "right"), "table_name"
    )
    unpivot_expr = "stack(2, left_column, right_values, right_column, -left_values) AS (column_name, step)"
    cumulative_window = f"OVER (PARTITION BY {', '.join(_PAIR_KEY)} ORDER BY day)"
    distance_exprs = alias_expressions(
        gap=f"abs(sum(CAST(count AS DECIMAL(19)) * step) {cumulative_window})",
        scale="CAST(left_values AS DECIMAL(19)) * right_values",
    )
    return (
        pairs.selectExpr("*", unpivot_expr)
        .join(daily_counts.filter("day IS NOT NULL"), ["table_name", "column_name"])
        .selectExpr(*_PAIR_KEY, *distance_exprs)
        .groupBy(*_PAIR_KEY, "scale")
        .agg(F.max("gap").alias("gap"))
    )
