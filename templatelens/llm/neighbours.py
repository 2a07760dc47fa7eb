"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A :class:`~templatelens.llm.space_partitions.Router` is fitted on a bounded sample and assigns each
vector to one partition. A query probes its most likely partitions, whose vectors are ranked
exactly. The number of probes required depends on the data, so it is calibrated: trial queries are
run by brute force against all rows, and the smallest probe count that reaches the target recall
is used.

If a table needs more partitions than one sample can support, a second level is added: each
partition is resampled and gets its own router, fitted in a separate task.

Partitions are concatenated and split into equal-sized tiles. Small partitions share a tile, so a
query is shuffled once for all of them, and large partitions span several tiles. Hot tiles are
salted (the ``shift`` column), so no task holds more than one tile's worth of queries or vectors.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from templatelens.llm.frames import broadcast_if_small
from templatelens.llm.space_partitions import NestedRouter, Router, train_router
from templatelens.llm.tasks import broadcast_with_worker_cache
from templatelens.llm.vectors import (
    HIT_DTYPE,
    Block,
    merge_top_k,
    normalize_vectors,
    lengths,
    find_nearest_neighbours,
    positions_in_runs,
)
from templatelens.session import stage

RECALL = 0.97
SAMPLE_SIZE = 8192
TRIAL_QUERIES = 512
TILE_BYTES = 16 * 1024**2

_SAMPLES_PER_PARTITION = 32
# Number of (query, partition) pairs to rank per batch.
_RANKS_PER_BATCH = 2**20
_HITS_SCHEMA = "query_no long, query_id long, row_no long, vec_id long, score double"
_IS_VALID_VECTOR = """vec_id IS NOT NULL
    AND forall(embedding, x -> (abs(double(x)) < double('inf')) IS TRUE)
    AND exists(embedding, x -> x <> 0)"""


@dataclass(frozen=True)
class VectorIndex:
    """A searchable index of valid vectors, staged with their ``row_no`` and ``partition``.

    ``sizes`` holds the row count of each partition. ``recall`` is the fraction of the trial
    queries' true ``k`` nearest neighbours found in their top ``probes`` partitions.
    """

    rows: DataFrame
    router: Router | NestedRouter
    sizes: np.ndarray
    k: int
    probes: int
    recall: float

    def neighbours(self, condition: str = "true") -> DataFrame:
        """Run :meth:`search` for indexed rows matching ``condition``, excluding self-matches."""
        return _search(self, self.rows.filter(condition))

    def search(self, queries_df: DataFrame) -> DataFrame:
        """Find ``k`` nearest neighbours for each row of ``queries_df`` (``vec_id``, ``embedding``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine
        similarity in double precision. Ties go to the smaller id. Each query gets ``k`` rows, or
        all rows if the index has fewer. Duplicate queries each get their own results, and invalid
        queries are dropped.
        """
        numbered_df = _filter_valid_vectors(queries_df).withColumn(
            "row_no", -1 - F.monotonically_increasing_id()
        )
        return _search(self, stage(numbered_df))


def build_index(
    vectors_df: DataFrame,
    k: int = 10,
    recall: float = RECALL,
    sample_size: int = SAMPLE_SIZE,
    trial_queries: int = TRIAL_QUERIES,
) -> VectorIndex:
    """Build a k-NN index over the valid rows of ``vectors_df`` (``vec_id``, ``embedding``).

    A row is invalid if its id or vector is null, or the vector is empty, all zero, or has a null
    or non-finite component. Vectors may have any length; shorter ones are treated as zero-padded.
    Duplicate rows are indexed separately. An empty table produces an index that returns no results.

    The target partition count is the square root of the row count. The router is fitted on a
    hash-based sample of about ``sample_size`` rows, with at most one partition per 32 sampled rows.
    If that allows half the target or less, each partition is subdivided using a sample of the same
    size. The probe count is calibrated on about ``trial_queries`` rows. Only those rows, the first
    sample and the routers are collected to the driver.
    """
    if k < 1 or not 0 < recall <= 1 or min(sample_size, trial_queries) < 1:
        raise ValueError(
            "need positive k and sample sizes, and a recall above 0 and at most 1"
        )
    valid_df = _filter_valid_vectors(vectors_df)
    n_rows = valid_df.count()
    sample = _sample_rows(valid_df, sample_size, F.lit(n_rows), "fit").toArrow()[
        "embedding"
    ]
    width = int(np.median(lengths(sample))) if len(sample) else 1
    router = _fit_router(sample, width, math.isqrt(n_rows))
    if 2 * max(sample_size // _SAMPLES_PER_PARTITION, 1) <= math.isqrt(n_rows):
        router = _fit_nested_router(valid_df, router, math.isqrt(n_rows), sample_size)
    return calibrate(
        stage(partition_vectors(vectors_df, router)), router, k, recall, trial_queries
    )


def partition_vectors(
    vectors_df: DataFrame, router: Router | NestedRouter, first_row_no: int = 0
) -> DataFrame:
    """Return valid rows with a ``partition`` and unique ``row_no``. Materialize before use."""
    row_no = first_row_no + F.monotonically_increasing_id()
    return _assign_partitions(_filter_valid_vectors(vectors_df), router).withColumn(
        "row_no", row_no
    )


def calibrate(
    partitioned_df: DataFrame,
    router: Router | NestedRouter,
    k: int,
    recall: float,
    trial_queries: int,
) -> VectorIndex:
    """Return an index using the fewest probes that reach ``recall`` on the trial queries."""
    sizes = partition_sizes(partitioned_df, router)
    trials = _sample_rows(
        partitioned_df, trial_queries, F.lit(int(sizes.sum())), "try"
    ).toArrow()
    required_probes = _count_required_probes(partitioned_df, router, trials, k)
    probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
    return VectorIndex(
        partitioned_df,
        router,
        sizes,
        k,
        probes,
        float((required_probes <= probes).mean()),
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.select(F.col("vec_id").cast("long"), "embedding").filter(
        _IS_VALID_VECTOR
    )


def _sample_rows(
    df: DataFrame, sample_size: int, n_rows: Column, salt: str
) -> DataFrame:
    """Return a deduplicated, hash-based sample of about ``sample_size`` rows per ``n_rows``."""
    bucket = F.pmod(
        F.xxhash64(F.lit(salt), "vec_id", "embedding"), F.greatest(n_rows, F.lit(1))
    )
    return df.filter(bucket < sample_size).dropDuplicates(["vec_id", "embedding"])


def _fit_router(sample: pa.ChunkedArray, width: int, n_partitions: int) -> Router:
    max_partitions = len(sample) // _SAMPLES_PER_PARTITION
    return train_router(
        normalize_vectors(sample, width), min(n_partitions, max_partitions)
    )


def _fit_nested_router(
    df: DataFrame, outer_router: Router, rows_per_partition: int, sample_size: int
) -> NestedRouter:
    """Split each outer partition into subpartitions of about ``rows_per_partition`` rows."""
    partitioned_df = _assign_partitions(df, outer_router)
    width = outer_router.width
    sizes = partition_sizes(partitioned_df, outer_router)

    def fit_inner_router(sample: pa.Table) -> pa.Table:
        partition = sample["partition"][0].as_py()
        router = _fit_router(
            sample["embedding"], width, math.ceil(sizes[partition] / rows_per_partition)
        )
        return pa.table(
            {
                "part": [partition],
                "matrix": [np.vstack(router).ravel().astype(np.float32)],
            }
        )

    grouped_samples = _sample_rows(
        partitioned_df, sample_size, _lookup_by_partition(sizes), "divide"
    ).groupBy("partition")
    fitted = grouped_samples.applyInArrow(
        fit_inner_router, "part long, matrix array<float>"
    ).toArrow()
    inner_routers = [train_router(np.empty((0, width)), 1)] * outer_router.n_partitions
    for partition, values in zip(fitted["part"].to_pylist(), fitted["matrix"]):
        matrix = values.values.to_numpy().reshape(width + 1, -1)
        inner_routers[partition] = Router(matrix[:-1], matrix[-1])
    return NestedRouter(outer_router, inner_routers)


def _broadcast_router(spark: SparkSession, router: Router | NestedRouter) -> Callable:
    """Broadcast a router with its code, so executors don't need the package installed."""
    return broadcast_with_worker_cache(
        spark, cloudpickle.loads, cloudpickle.dumps(router)
    )


def _assign_partitions(df: DataFrame, router: Router | NestedRouter) -> DataFrame:
    """Add a ``partition`` column with the router's assignment for each row."""
    get_router = _broadcast_router(df.sparkSession, router)
    width = router.width

    @F.arrow_udf("int")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            get_router().homes(normalize_vectors(embeddings, width)), pa.int32()
        )

    return df.withColumn("partition", predict_partition("embedding"))


def partition_sizes(
    partitioned_df: DataFrame, router: Router | NestedRouter
) -> np.ndarray:
    """Return the row count of each partition."""
    sizes = np.zeros(router.n_partitions, np.int64)
    for partition, size in partitioned_df.groupBy("partition").count().collect():
        sizes[partition] = size
    return sizes


def _lookup_by_partition(values: np.ndarray) -> Column:
    """Return a column that indexes ``values`` by each row's ``partition``."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<long>")[
        F.col("partition")
    ]


def _count_required_probes(
    partitioned_df: DataFrame, router: Router | NestedRouter, trials: pa.Table, k: int
) -> np.ndarray:
    """Count the probes required to find each true neighbour of each trial query."""
    max_probes = np.array([router.n_partitions])
    if not len(trials):
        return max_probes
    width = int(lengths(trials["embedding"]).max())
    get_queries = broadcast_with_worker_cache(
        partitioned_df.sparkSession, Block, *Block.of(trials, width)
    )

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hits = merge_top_k([], k)
        for batch in batches:
            hits = merge_top_k(
                [
                    hits,
                    find_nearest_neighbours(get_queries(), Block.of(batch, width), k),
                ],
                k,
            )
        yield from _to_arrow_table(hits).to_batches()

    ground_truth_df = _top(
        partitioned_df.mapInArrow(search_brute_force, _HITS_SCHEMA), k
    ).select("query_no", "row_no")
    neighbours_by_query = partitioned_df.join(
        F.broadcast(ground_truth_df), "row_no"
    ).groupBy("query_no")
    query_vectors = dict(
        zip(
            trials["row_no"].to_pylist(),
            normalize_vectors(trials["embedding"], router.width),
        )
    )
    required_probes = [
        router.ranking(query_vectors[query_no][None])[0].argsort()[partitions] + 1
        for query_no, partitions in neighbours_by_query.agg(
            F.collect_list("partition")
        ).collect()
    ]
    return np.concatenate(required_probes) if required_probes else max_probes


def _search(index: VectorIndex, queries_df: DataFrame) -> DataFrame:
    k = index.k
    rows_per_tile = max(TILE_BYTES // (8 * index.router.width), 1)

    def rerank(queries: pa.Table, held: pa.Table) -> pa.Table:
        return _to_arrow_table(merge_top_k(_search_tile(queries, held, k), k))

    def group_by_salted_tile(df: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = df.join(salt_counts_df, "tile").selectExpr(
            "* EXCEPT (n_shifts)", f"{salt_expr} AS shift"
        )
        return salted_df.groupBy("tile", "shift")

    probes_df = _route_queries(index, queries_df, rows_per_tile).selectExpr(
        "* EXCEPT (visits)", "inline(visits)"
    )
    n_salts = F.ceil(F.count("*") / rows_per_tile).alias("n_shifts")
    salt_counts_df = broadcast_if_small(stage(probes_df.groupBy("tile").agg(n_salts)))
    partition_offset = _lookup_by_partition(index.sizes.cumsum() - index.sizes)
    position = partition_offset + F.pmod(
        F.xxhash64("row_no"), _lookup_by_partition(index.sizes)
    )
    tiled_df = index.rows.withColumn("tile", F.floor(position / rows_per_tile))
    cogrouped = group_by_salted_tile(
        probes_df, "pmod(xxhash64(row_no), n_shifts)"
    ).cogroup(group_by_salted_tile(tiled_df, "explode(sequence(0, n_shifts - 1))"))
    return _top(cogrouped.applyInArrow(rerank, _HITS_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _route_queries(
    index: VectorIndex, queries_df: DataFrame, rows_per_tile: int
) -> DataFrame:
    """Stage each query with the tiles to probe (``visits``), enough to return ``k`` rows."""
    sizes = index.sizes
    probes = index.probes
    k = index.k
    width = index.router.width
    get_router = _broadcast_router(queries_df.sparkSession, index.router)
    batch_size = _RANKS_PER_BATCH // len(sizes) + 1

    def select_probes(vectors: np.ndarray) -> pa.Array:
        ranking = get_router().ranking(vectors)
        ranked_sizes = sizes[ranking]
        should_probe = (np.arange(len(sizes)) < probes) | (
            ranked_sizes.cumsum(axis=1) - ranked_sizes <= k
        )
        is_probed = np.zeros_like(should_probe)
        np.put_along_axis(is_probed, ranking, should_probe & (ranked_sizes > 0), axis=1)
        return _group_probes_by_tile(is_probed, sizes, rows_per_tile)

    @F.arrow_udf("array<struct<tile: long, probed: array<int>>>")
    def route(embeddings: pa.Array) -> pa.Array:
        vectors = normalize_vectors(embeddings, width)
        return pa.concat_arrays(
            [
                select_probes(vectors[offset:][:batch_size])
                for offset in range(0, len(vectors), batch_size)
            ]
        )

    return stage(queries_df.drop("partition").withColumn("visits", route("embedding")))


def _group_probes_by_tile(
    is_probed: np.ndarray, sizes: np.ndarray, rows_per_tile: int
) -> pa.Array:
    """Return each query's ``probed`` partitions, grouped by ``tile``."""
    query_indices, partitions = np.nonzero(is_probed)
    ends = sizes.cumsum()
    first_tile = (ends - sizes)[partitions] // rows_per_tile
    last_tile = (ends - 1)[partitions] // rows_per_tile
    probe_indices = np.repeat(np.arange(len(query_indices)), last_tile - first_tile + 1)
    query_indices = query_indices[probe_indices]
    tiles = first_tile[probe_indices] + positions_in_runs(probe_indices)
    group_starts = np.flatnonzero(
        np.diff(query_indices, prepend=-1) | np.diff(tiles, prepend=-1)
    )
    offsets = np.append(group_starts, len(probe_indices)).astype(np.int32)
    probed = pa.ListArray.from_arrays(
        offsets, partitions[probe_indices].astype(np.int32)
    )
    tile_probes = pa.StructArray.from_arrays(
        [pa.array(tiles[group_starts]), probed], ["tile", "probed"]
    )
    offsets = np.searchsorted(
        query_indices[group_starts], np.arange(len(is_probed) + 1)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), tile_probes)


def _search_tile(queries: pa.Table, held: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Search each partition of a tile's indexed rows (``held``) with the queries that probe it."""
    if not len(queries) or not len(held):
        return
    width = min(int(lengths(table["embedding"]).max()) for table in (queries, held))
    query_block = Block.of(queries, width)
    index_block = Block.of(held, width)
    probed = queries["probed"].combine_chunks()
    query_indices = probed.value_parent_indices().to_numpy()
    probed_partitions = probed.flatten().to_numpy()
    row_partitions = held["partition"].to_numpy()
    for partition in np.intersect1d(probed_partitions, row_partitions):
        yield find_nearest_neighbours(
            query_block.take(query_indices[probed_partitions == partition]),
            index_block.take(row_partitions == partition),
            k,
        )


def _to_arrow_table(hits: np.ndarray) -> pa.Table:
    return pa.table({name: hits[name] for name in HIT_DTYPE.names})


def _top(hits_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    return hits_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
