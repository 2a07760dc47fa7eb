"""Fit linear trends to the number of rows loaded into each table per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.functions.text import fold_columns

MIN_DAYS = 14

_EPSILON = 1e-6
_OUTLIER_THRESHOLD = "3 * rmse + 0.001D"
_TABLE_KEY = ("table_schema", "table_name")
_TABLE_WINDOW = "OVER (PARTITION BY table_schema, table_name)"
_DAY_ORDERED_WINDOW = "OVER (PARTITION BY table_schema, table_name ORDER BY day)"


def fit_load_trends(rows: DataFrame) -> DataFrame:
    """Fit a least-squares line to each table's daily loads, forecast one day and count outliers.

    Idle days count as 0 but are never materialized. Each load day accounts for the following idle
    days in closed form, so a bad timestamp in 1900 adds one row rather than 45,000. The windows
    operate on daily totals, so partition size is bounded by the number of calendar days.
    """
    daily_counts = (
        rows.filter("loaded_at IS NOT NULL")
        .selectExpr(*fold_columns(*_TABLE_KEY), "date(loaded_at) AS day")
        .groupBy(*_TABLE_KEY, "day")
        .agg(F.count("*").alias("y"))
    )
    window_exprs = alias_expressions(
        first_day=f"min(day) {_TABLE_WINDOW}",
        last_day=f"max(day) {_TABLE_WINDOW}",
        total=f"sum(y) {_TABLE_WINDOW}",
        idle=f"double(coalesce(datediff(lead(day) {_DAY_ORDERED_WINDOW}, day) - 1, 0))",
    )
    idle_squared_error = f"""idle * pow({_predicted_count("x + (idle + 1) / 2")}, 2)
        + pow(slope, 2) * {_sum_squared_deviations("idle")}"""
    squared_error = f"pow(y - {_predicted_count('x')}, 2) + {idle_squared_error}"
    outlier_count = f"IF(abs(y - {_predicted_count('x')}) > {_OUTLIER_THRESHOLD}, 1, 0) + idle - {_count_inlier_idle_days()}"
    fit_exprs = {
        "intercept": "intercept",
        "slope": "slope",
        "rmse": "rmse",
        "next_day_rows": _predicted_count("n"),
    }
    return (
        daily_counts.selectExpr("*", *window_exprs)
        .selectExpr(
            "*",
            "datediff(day, first_day) AS x",
            "datediff(last_day, first_day) + 1L AS n",
        )
        .filter(f"n >= {MIN_DAYS}")
        .selectExpr(
            "*",
            f"sum((x - (n - 1) / 2) * y) {_TABLE_WINDOW} / {_sum_squared_deviations('n')} AS slope",
        )
        .selectExpr("*", "total / n - slope * (n - 1) / 2 AS intercept")
        .selectExpr("*", f"sqrt(sum({squared_error}) {_TABLE_WINDOW} / n) AS rmse")
        .selectExpr(
            "*", f"sum(bigint({outlier_count})) {_TABLE_WINDOW} AS unusual_days"
        )
        .filter("x = 0")
        .selectExpr(
            *_TABLE_KEY,
            "first_day",
            "n AS day_count",
            *alias_expressions(
                **{
                    k: f"IF(abs({v}) < {_EPSILON}, 0D, {v})"
                    for k, v in fit_exprs.items()
                }
            ),
            "unusual_days",
        )
    )


def _predicted_count(day_index: str) -> str:
    return f"(intercept + slope * ({day_index}))"


def _sum_squared_deviations(n_days: str) -> str:
    """Build SQL for the sum of squared deviations from the mean of ``n_days`` consecutive days."""
    return f"({n_days} * (pow({n_days}, 2) - 1) / 12)"


def _count_inlier_idle_days() -> str:
    """Build SQL that counts the idle days after day ``x`` whose zero load is not an outlier."""
    crossings = f"(-({_OUTLIER_THRESHOLD}) - intercept) / slope, ({_OUTLIER_THRESHOLD} - intercept) / slope"
    first_inlier = f"ceil(least(greatest(least({crossings}), x + 1), x + idle + 1))"
    last_inlier = f"floor(greatest(least(greatest({crossings}), x + idle), x))"
    return f"""CASE
        WHEN slope <> 0 THEN {last_inlier} - {first_inlier} + 1
        WHEN abs(intercept) <= {_OUTLIER_THRESHOLD} THEN idle
        ELSE 0 END"""
