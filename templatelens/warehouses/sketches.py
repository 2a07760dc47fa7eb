"""Low-cost estimates for deciding where an exact comparison is worth running.

Each estimate aggregates a single scan into mergeable sketches of bounded size, so shuffle volume
scales with the number of tables rather than rows. Counts are exact for small groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.functions.times import from_micros, to_micros
from templatelens.warehouses.rows import union_sides, date_cells

# Sketches with 2**14 entries have a standard error of about 0.8%.
_LG_NOMINAL_ENTRIES = 14
# A quantile sketch of this size has a rank error below 0.25% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1200
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_COLUMN_KEY = ("side", "table_name", "column_name")


def estimate_column_cardinality(
    left_rows: DataFrame, right_rows: DataFrame
) -> DataFrame:
    """Estimate each date column's distinct count at millisecond precision (its profile size)."""
    rounded_micros = "micros + 500 - pmod(micros + 500, 1000)"
    agg_exprs = alias_expressions(
        cell_count="count(*)",
        null_count="count_if(micros IS NULL)",
        distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg({rounded_micros}, {_LG_NOMINAL_ENTRIES}))",
    )
    return (
        _extract_date_micros(left_rows, right_rows)
        .groupBy(*_COLUMN_KEY)
        .agg(*map(F.expr, agg_exprs))
    )


def estimate_date_quantiles(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Compute the exact range and approximate 5%, 50% and 95% quantiles of each date column.

    The sketch stores integer microseconds, so every quantile is an actual input value, even for
    sentinel dates that a double cannot represent exactly.
    """
    ranks = ", ".join(f"{rank}D" for rank in _QUANTILES.values())
    sketch_expr = f"kll_sketch_agg_bigint(micros, {_QUANTILE_SKETCH_SIZE})"
    agg_exprs = alias_expressions(
        value_count="count(*)",
        min_value=from_micros("min(micros)"),
        max_value=from_micros("max(micros)"),
        quantiles=f"kll_sketch_get_quantile_bigint({sketch_expr}, array({ranks}))",
    )
    quantiles = {
        name: from_micros(f"quantiles[{i}]") for i, name in enumerate(_QUANTILES)
    }
    return (
        _extract_date_micros(left_rows, right_rows)
        .filter("cell_value IS NOT NULL")
        .groupBy(*_COLUMN_KEY)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("* EXCEPT (quantiles)", *alias_expressions(**quantiles))
    )


def estimate_key_overlap(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Estimate each table's distinct key count on the left, on the right and in common."""

    def sketch_expr(side: str) -> str:
        return f"theta_sketch_agg(IF(side = '{side}', row_key, NULL), {_LG_NOMINAL_ENTRIES})"

    agg_exprs = alias_expressions(
        left_count="count_if(side = 'left')",
        right_count="count_if(side = 'right')",
        left_keys=f"theta_sketch_estimate({sketch_expr('left')})",
        right_keys=f"theta_sketch_estimate({sketch_expr('right')})",
        overlap=f"theta_sketch_estimate(theta_intersection({sketch_expr('left')}, {sketch_expr('right')}))",
    )
    return (
        union_sides(left_rows, right_rows)
        .groupBy("table_name")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "* EXCEPT (overlap)", "least(overlap, left_keys, right_keys) AS shared_keys"
        )
    )


def _extract_date_micros(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    return date_cells(union_sides(left_rows, right_rows)).selectExpr(
        *_COLUMN_KEY, "cell_value", *alias_expressions(micros=to_micros("cell_value"))
    )
