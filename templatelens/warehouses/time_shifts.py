"""Detect time zone shifts and precision loss that explain differences in a date column.

Each candidate shifts the left values by a whole number of 15-minute *slots* and truncates them to a
unit. Its *overlap* with the right values is a cross-correlation of two histograms. Evaluating all
452 candidates per value would expand the data 452-fold, so only non-zero terms are computed:

* For units up to a second, shifting and truncation commute, and two values can match only if they
  have the same offset within their slots. Values are joined on that offset within blocks of slots,
  and each matched pair determines a shift.
* A slot maps to a given day for a contiguous range of shifts. A day's overlap changes only at the
  boundaries of those ranges, so running sums over the boundaries cover all shifts at once.

Values are pre-aggregated into counts, so large tables and sentinel dates do not cause key skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import literals, alias_expressions
from templatelens.functions.times import to_micros
from templatelens.session import stage
from templatelens.warehouses.rows import union_sides, date_cells

SLOT_MINUTES = 15
MAX_SHIFT_MINUTES = 840
# Candidate truncation units and their lengths in microseconds, from finest to coarsest.
MICROS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": 10**3,
    "second": 10**6,
    "day": 86_400 * 10**6,
}

_COLUMN_KEY = ["table_name", "column_name"]
_MICROS_PER_SLOT = SLOT_MINUTES * 60 * 10**6
_MAX_SHIFT_SLOTS = MAX_SHIFT_MINUTES // SLOT_MINUTES
_SLOTS_PER_DAY = MICROS_PER_UNIT["day"] // _MICROS_PER_SLOT
_SLOTS_PER_BLOCK = 4 * _MAX_SHIFT_SLOTS


def find_best_shifts(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Find the candidate with the highest overlap for each date column with values on both sides.

    Ties are broken by smallest absolute shift, then positive shift, then finer ``cut_unit``.
    ``explained_values`` is the best overlap, ``explained_share`` is its fraction of the right
    values, and ``equal_values`` is the overlap without shifting or truncation. Row keys, schemas
    and catalogs are ignored.
    """
    count_exprs = alias_expressions(
        n_left="count_if(side = 'left')", n_right="count_if(side = 'right')"
    )
    value_counts = stage(
        date_cells(union_sides(left_rows, right_rows))
        .filter("cell_value IS NOT NULL")
        .groupBy(*_COLUMN_KEY, "cell_value")
        .agg(*map(F.expr, count_exprs))
        .selectExpr(
            "* EXCEPT (cell_value)", *alias_expressions(micros=to_micros("cell_value"))
        )
    )
    total_exprs = alias_expressions(
        left_values="sum(n_left)",
        right_values="sum(n_right)",
        equal_values="sum(least(n_left, n_right))",
    )
    best_candidate_expr = (
        "max(struct(overlap, -abs(shift), shift, -unit AS fineness)) AS best"
    )
    candidates = _compute_time_overlaps(value_counts).unionByName(
        _compute_day_overlaps(value_counts)
    )
    return (
        value_counts.groupBy(*_COLUMN_KEY)
        .agg(*map(F.expr, total_exprs))
        .filter("left_values > 0 AND right_values > 0")
        .join(
            candidates.groupBy(*_COLUMN_KEY).agg(F.expr(best_candidate_expr)),
            _COLUMN_KEY,
            "left",
        )
        .selectExpr(
            *_COLUMN_KEY,
            "left_values",
            "right_values",
            *alias_expressions(
                shift_minutes=f"int(coalesce(best.shift, 0) * {SLOT_MINUTES})",
                cut_unit=f"array({literals(MICROS_PER_UNIT)})[coalesce(-best.fineness, 0)]",
                equal_values="equal_values",
                explained_values="coalesce(best.overlap, 0)",
                explained_share="coalesce(best.overlap, 0) / right_values",
            ),
        )
    )


def _compute_time_overlaps(value_counts: DataFrame) -> DataFrame:
    """Compute every positive ``overlap`` by ``shift`` and ``unit`` index for sub-day units."""
    unit_sizes = ", ".join(
        str(size) for size in MICROS_PER_UNIT.values() if size < _MICROS_PER_SLOT
    )
    counts_by_unit = value_counts.selectExpr(
        "*", f"posexplode(array({unit_sizes})) AS (unit, size)"
    ).selectExpr(
        "*",
        *alias_expressions(
            slot=_floor_div("micros", _MICROS_PER_SLOT),
            phase=f"pmod(micros, {_MICROS_PER_SLOT}) DIV size",
        ),
    )
    block_bounds = (
        _floor_div(f"slot + {shift}", _SLOTS_PER_BLOCK)
        for shift in (-_MAX_SHIFT_SLOTS, _MAX_SHIFT_SLOTS)
    )
    join_keys = [*_COLUMN_KEY, "unit", "phase"]
    left = (
        counts_by_unit.filter("n_left > 0")
        .groupBy(*join_keys, "slot")
        .agg(F.sum("n_left").alias("n_left"))
        .selectExpr("*", f"explode(sequence({', '.join(block_bounds)})) AS block")
    )
    right = counts_by_unit.filter("n_right > 0 AND micros % size = 0").selectExpr(
        *join_keys,
        "n_right",
        *alias_expressions(target="slot", block=_floor_div("slot", _SLOTS_PER_BLOCK)),
    )
    return (
        left.join(right, [*join_keys, "block"])
        .filter(f"abs(target - slot) <= {_MAX_SHIFT_SLOTS}")
        .groupBy(*_COLUMN_KEY, "unit", F.expr("target - slot AS shift"))
        .agg(F.expr("sum(least(n_left, n_right)) AS overlap"))
    )


def _compute_day_overlaps(value_counts: DataFrame) -> DataFrame:
    """Compute positive overlaps by ``shift`` for values truncated to days.

    For each range of shifts with constant overlap, only the shift closest to zero is returned.
    """
    day_bounds = (
        _floor_div(f"slot + {shift}", _SLOTS_PER_DAY)
        for shift in (-_MAX_SHIFT_SLOTS, _MAX_SHIFT_SLOTS)
    )
    left = (
        value_counts.filter("n_left > 0")
        .groupBy(
            *_COLUMN_KEY, F.expr(_floor_div("micros", _MICROS_PER_SLOT)).alias("slot")
        )
        .agg(F.sum("n_left").alias("n_left"))
        .selectExpr("*", f"explode(sequence({', '.join(day_bounds)})) AS day")
    )
    right_midnights = value_counts.filter(
        f"n_right > 0 AND micros % {MICROS_PER_UNIT['day']} = 0"
    ).selectExpr(*_COLUMN_KEY, "n_right", f"micros DIV {MICROS_PER_UNIT['day']} AS day")
    start_shift = f"greatest(day * {_SLOTS_PER_DAY} - slot, {-_MAX_SHIFT_SLOTS})"
    end_shift = f"least((day + 1) * {_SLOTS_PER_DAY} - slot, {_MAX_SHIFT_SLOTS + 1})"
    partition_columns = ", ".join(_COLUMN_KEY)
    running_count = f"sum(change) OVER (PARTITION BY {partition_columns}, day ORDER BY shift ROWS UNBOUNDED PRECEDING)"
    shift_window = f"OVER (PARTITION BY {partition_columns} ORDER BY shift)"
    candidate_exprs = alias_expressions(
        unit=str(list(MICROS_PER_UNIT).index("day")),
        shift=f"greatest(shift, least(0, lead(shift) {shift_window} - 1))",
        overlap=f"sum(gain) {shift_window}",
    )
    return (
        left.join(right_midnights, [*_COLUMN_KEY, "day"])
        .selectExpr(
            "*",
            f"stack(2, {start_shift}, n_left, {end_shift}, -n_left) AS (shift, change)",
        )
        .selectExpr("*", *alias_expressions(held=running_count))
        .groupBy(*_COLUMN_KEY, "shift")
        .agg(
            F.expr("sum(least(held, n_right) - least(held - change, n_right)) AS gain")
        )
        .selectExpr(*_COLUMN_KEY, *candidate_exprs)
        .filter("overlap > 0")
    )


def _floor_div(dividend: str, divisor: int) -> str:
    return f"({dividend} - pmod({dividend}, {divisor})) DIV {divisor}"
