"""Streaming aggregations that maintain daily counts.

Rows may arrive weeks late and must still be counted, so these streams have no watermark and their
state grows with the result. On a cluster, use the RocksDB state store to keep that state off-heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.functions.times import round_to_millis
from templatelens.session import cached
from templatelens.sources import profile_exports
from templatelens.streaming.runner import StreamRunner, await_all
from templatelens.warehouses.profiles import BY_DAY, sum_counts, count_diff_columns
from templatelens.warehouses.rows import union_sides, date_cells


def import_daily_totals(lines: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain ``daily_profile_totals`` from export lines and return it when the streams stop.

    Lines are deduplicated across all batches. Invalid lines go to ``quarantined_stream_lines``.
    A total that overflows 64 bits is null and is also recorded in ``overflowed_totals``.
    """
    parsed_df = profile_exports.parse_lines(lines)
    key = [*profile_exports.COLUMN_KEY, BY_DAY]
    totals_table = runner.store.keyed_table("daily_profile_totals", key)
    overflow_table = runner.store.keyed_table("overflowed_totals", key)
    quarantine_table = runner.store.table("quarantined_stream_lines")
    daily_totals_df = sum_counts(
        profile_exports.get_distinct_valid_rows(parsed_df), BY_DAY
    )

    def write_totals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            totals_table.upsert(batch_df, batch_id)
            overflow_table.upsert(
                batch_df.filter("row_count IS NULL").drop("row_count"), batch_id
            )

    await_all(
        runner.start("daily_profile_totals", daily_totals_df, write_totals),
        runner.start(
            "quarantined_lines",
            profile_exports.get_invalid_lines(parsed_df),
            quarantine_table.append,
        ),
    )
    return totals_table.read()


def reconcile_daily(
    left_df: DataFrame, right_df: DataFrame, runner: StreamRunner
) -> DataFrame:
    """Maintain both sides' daily cell counts in ``daily_comparison`` and return the final table.

    The streams are unioned into one aggregation, so no rows are buffered for a join and the state
    is two counts per column and day.
    """
    key = ["table_name", "column_name", BY_DAY]
    count_exprs = alias_expressions(
        left_count="sum(IF(side = 'left', 1, NULL))",
        right_count="sum(IF(side = 'right', 1, NULL))",
    )
    comparison_df = (
        date_cells(union_sides(left_df, right_df))
        .withColumn(BY_DAY, F.expr(f"date({round_to_millis('cell_value')})"))
        .groupBy(*key)
        .agg(*map(F.expr, count_exprs))
        .selectExpr("*", *count_diff_columns())
    )
    table = runner.store.keyed_table("daily_comparison", key)
    await_all(runner.start("daily_comparison", comparison_df, table.upsert))
    return table.read()
