"""Skew-tolerant helpers for computing results on narrow rows and joining them back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from templatelens.session import stage

HOT_KEYS = 4096
# With a key and two numbers per row, this many rows take about 64 MB in a broadcast hash table.
BROADCAST_LIMIT_ROWS = 500_000

# By default, JSON serialization truncates timestamps to milliseconds.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_key() -> Column:
    """Return a 128-bit hash of the whole row, which identifies it despite null or duplicate ids."""
    return F.unhex(
        F.md5(F.to_json(F.struct("*"), _FULL_PRECISION_TIMESTAMP_OPTIONS))
    ).alias("row_key")


def broadcast_if_small(df: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Count the rows and hint a broadcast join if within the limit, otherwise a shuffle hash join.

    Neither strategy sorts the wide rows on the other side. If ``df`` holds collected arrays, pass
    the ``entries`` they were aggregated from, which are counted instead.
    """
    n_rows = (df if entries is None else entries).count()
    return df.hint("broadcast" if n_rows <= BROADCAST_LIMIT_ROWS else "shuffle_hash")


def replicate_rows(df: DataFrame, keys: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each row of ``df`` by the sum of ``copies`` for its ``row_key`` in ``copy_counts``.

    ``keys`` holds the :func:`row_key` of every row in ``df``. Only duplicate keys and exceptions to
    the most common copy count are joined. If they are small enough to broadcast, the texts are not
    shuffled; otherwise they are shuffled once, on their uniformly distributed key.
    """
    copy_plan = stage(
        keys.selectExpr("row_key", "1L AS present", "0L AS copies")
        .unionByName(copy_counts.selectExpr("row_key", "0L AS present", "copies"))
        .groupBy("row_key")
        .agg(
            (F.sum("present") > 1).alias("is_repeated"), F.sum("copies").alias("copies")
        )
    )
    default_copies, has_duplicates = copy_plan.selectExpr(
        "coalesce(mode(copies), 0)", "any(is_repeated)"
    ).first()
    overrides = broadcast_if_small(
        copy_plan.filter(f"copies <> {default_copies} OR is_repeated")
    )
    with_copies = (
        df.select(F.struct("*").alias("row"), row_key())
        .join(overrides, "row_key", "left")
        .fillna({"copies": default_copies, "is_repeated": False})
        .filter("copies > 0")
    )
    if has_duplicates:
        deduplicated = with_copies.filter("is_repeated").dropDuplicates(["row_key"])
        with_copies = with_copies.filter("NOT is_repeated").unionByName(deduplicated)
    return with_copies.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def skew_join(
    facts: DataFrame, entries: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` (``inner`` or ``left``) to ``entries``, which has one small row per key.

    The ``n_facts`` column of ``entries`` is the number of fact rows for the key. Hot keys hold more
    than 1 / :data:`HOT_KEYS` of all fact rows, so there are always fewer than :data:`HOT_KEYS` of
    them. They are broadcast to avoid shuffling their fact rows. Both sides are read several times,
    so they should be staged.
    """
    (total_facts,) = entries.selectExpr("coalesce(sum(n_facts), 0)").first()
    hot_entries = F.broadcast(
        entries.filter(F.col("n_facts") > total_facts // HOT_KEYS)
    )
    non_skewed = facts.join(hot_entries, on, "left_anti").join(entries, on, how)
    return facts.join(hot_entries, on).unionByName(non_skewed).drop("n_facts")


def with_prefix_sum(
    df: DataFrame, value: str, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_before``, the sum of ``value`` over the preceding rows of the ``group``.

    Rows are split into range partitions of about equal size that are summed independently, and only
    the per-partition totals are combined. ``df`` is read twice, and the ``group`` columns must not
    contain nulls.
    """
    partitioned = stage(
        df.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group, "_range"]

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*range_keys, sum_preceding("_total", group, ["_range"]).alias("_start"))
    )
    total = F.col("_start") + sum_preceding(value, range_keys, order)
    return partitioned.join(offsets, range_keys).select(
        *df.columns, total.alias("total_before")
    )
