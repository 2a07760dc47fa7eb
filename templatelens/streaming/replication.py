"""Streaming check for source warehouse rows that were not replicated to the target in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.session import cached
from templatelens.sources.daily_log import DailyLog
from templatelens.streaming.runner import StreamRunner, await_all
from templatelens.warehouses.replication import (
    ROW_COLUMNS,
    aggregate_daily_arrivals,
    filter_traceable_rows,
    with_replication_status,
)


def flag_unreplicated(
    left_df: DataFrame, right_df: DataFrame, runner: StreamRunner
) -> DataFrame:
    """Maintain ``unreplicated_rows`` and return it when the stream stops.

    A stream-stream join would need a watermark, which drops late rows and leaves the most recent
    ones unresolved. Instead, an unmatched left row is flagged on arrival and cleared when its match
    arrives. After each batch, the table is exact for all rows seen so far.

    State for later batches is stored by day: ``right_arrivals`` holds the aggregated right rows and
    ``suspects`` holds every row ever flagged. A batch reads only the days relevant to its own rows,
    however late they are.
    """
    store = runner.store
    flagged_log = DailyLog(
        store, "suspects", _with_day(filter_traceable_rows(left_df)).schema
    )
    arrivals_log = DailyLog(
        store,
        "right_arrivals",
        aggregate_daily_arrivals(filter_traceable_rows(right_df)).schema,
    )
    unreplicated_table = store.keyed_table("unreplicated_rows", ["row_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_left = _with_day(batch_df.filter("is_left").select(*ROW_COLUMNS))
            new_right = aggregate_daily_arrivals(batch_df.filter("NOT is_left"))
            arrivals_log.append(new_right)
            resolved_df = with_replication_status(
                flagged_log.on_days_of(new_right), new_right
            ).filter("is_replicated")
            status_df = with_replication_status(
                new_left, arrivals_log.on_days_of(new_left)
            )
            with cached(status_df.filter("NOT is_replicated")) as unmatched_df:
                flagged_log.append(unmatched_df.drop("is_replicated"))
                changes_df = unmatched_df.unionByName(resolved_df.distinct()).drop(
                    "day"
                )
                unreplicated_table.upsert(changes_df, batch_id, deleted="is_replicated")

    left_stream = filter_traceable_rows(left_df).withColumn("is_left", F.lit(True))
    right_stream = filter_traceable_rows(right_df).withColumn("is_left", F.lit(False))
    await_all(
        runner.start("unreplicated_rows", left_stream.union(right_stream), write_batch)
    )
    return unreplicated_table.read()


def _with_day(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "date(loaded_at) AS day")
