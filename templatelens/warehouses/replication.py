"""Check which rows of the old warehouse were replicated to the new one within 24 hours.

The 24 hours after a load span the rest of that day and the start of the next, so two timestamps per
key and day are enough to check every row: that day's last arrival and the next day's first. This
turns a range join into an equi-join on unique keys, regardless of how often a key is loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import struct
from templatelens.functions.text import fold

ROW_COLUMNS = ("row_id", "table_schema", "table_name", "row_key", "loaded_at")


def filter_traceable_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that have both a key and a load time, without their cells."""
    return rows.filter("row_key IS NOT NULL AND loaded_at IS NOT NULL").select(
        *ROW_COLUMNS
    )


def aggregate_daily_arrivals(right_rows: DataFrame) -> DataFrame:
    """Compute the last same-day and first next-day arrival per table, key and ``day``.

    ``right_rows`` is the output of :func:`filter_traceable_rows`.
    """
    stack_expr = """stack(2, date(loaded_at), loaded_at, NULL, date(loaded_at) - 1, NULL, loaded_at)
        AS (day, last_same_day, first_next_day)"""
    return _merged(
        right_rows.selectExpr(
            f"{fold('table_name')} AS table_key", "row_key", stack_expr
        )
    )


def with_replication_status(left_rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``is_replicated`` to the left rows, ignoring schema and catalog when matching.

    ``left_rows`` is the output of :func:`filter_traceable_rows`, and ``arrivals`` holds the
    :func:`aggregate_daily_arrivals` results for any number of batches.
    """
    # Joining on a struct makes both sides read directly from a shuffle. AQE requires this to split
    # the skewed left partition of a key that was loaded many times on one day.
    keyed_arrivals = _merged(arrivals).selectExpr(
        "struct(table_key, row_key, day) AS slot", "last_same_day", "first_next_day"
    )
    join_key = struct(
        table_key=fold("table_name"), row_key="row_key", day="date(loaded_at)"
    )
    arrived_in_time = (
        "last_same_day >= loaded_at OR first_next_day <= loaded_at + INTERVAL 24 HOURS"
    )
    return (
        left_rows.selectExpr("*", f"{join_key} AS slot")
        .join(keyed_arrivals, "slot", "left")
        .selectExpr(*left_rows.columns, f"({arrived_in_time}) IS TRUE AS is_replicated")
    )


def _merged(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("table_key", "row_key", "day").agg(
        F.max("last_same_day").alias("last_same_day"),
        F.min("first_next_day").alias("first_next_day"),
    )
