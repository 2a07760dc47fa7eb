"""Fetch selected rows from a table of large documents without shuffling the documents.

Rows are selected using a few narrow columns, which must then be joined back. A plain join would
shuffle every document once the selected ids exceed the broadcast limit. Instead, each id carries a
hash of its source file. The ids are split by file into buckets small enough to broadcast, and each
bucket is joined only to its own files, so the table is still read once and is not shuffled.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.operators import joins
from templatelens.session import run_concurrently, stage

ORIGIN_COLUMN = "_origin"


def origin(df: DataFrame) -> Column:
    """Return a hash of each row's source file path, or null if ``df`` is not a file scan."""
    try:
        return F.xxhash64(df.metadataColumn("_metadata").file_path).alias(ORIGIN_COLUMN)
    except AnalysisException:
        return F.lit(None).cast("long").alias(ORIGIN_COLUMN)


def fetch_rows_by_key(
    df: DataFrame,
    chosen: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join ``df`` to ``chosen`` on a non-skewed ``key`` and apply ``transform`` to the result.

    ``chosen`` must include the :func:`origin` of each key. ``transform`` must be row-wise, since it
    may be applied to each bucket separately. A bucket that is still too large to broadcast, for
    example when origins are null, falls back to a shuffle join.
    """

    def join_and_transform(source_df: DataFrame, lookup: joins.Lookup) -> DataFrame:
        lookup_df = lookup.entries.drop(ORIGIN_COLUMN)
        return transform(
            source_df.join(
                F.broadcast(lookup_df) if lookup.is_broadcast else lookup_df, key
            )
        )

    def fetch_bucket(bucket_id: int) -> DataFrame:
        bucket_keys_df = full_lookup.entries.filter(
            get_bucket_id(F.col(ORIGIN_COLUMN)) == bucket_id
        )
        bucket_df = df.filter(get_bucket_id(origin(df)) == bucket_id)
        return stage(
            join_and_transform(
                bucket_df, joins.Lookup(bucket_keys_df, [key], is_stored=True)
            )
        )

    def get_bucket_id(file_hash: Column) -> Column:
        # Use twice the minimum number of buckets, because files differ in size.
        n_buckets = math.ceil(2 * full_lookup.size / joins.BROADCAST_LIMIT_BYTES)
        return F.pmod(F.coalesce(file_hash, F.lit(0)), F.lit(n_buckets))

    full_lookup = joins.Lookup(chosen, [key])
    if full_lookup.is_broadcast:
        return join_and_transform(df, full_lookup)
    bucket_ids = (
        full_lookup.entries.select(get_bucket_id(F.col(ORIGIN_COLUMN)))
        .distinct()
        .collect()
    )
    bucket_dfs = run_concurrently(
        df.sparkSession, *(partial(fetch_bucket, *row) for row in bucket_ids)
    )
    return reduce(DataFrame.union, bucket_dfs)
