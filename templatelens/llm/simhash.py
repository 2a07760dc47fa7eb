"""Group near-duplicate documents by their 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` blocks (Manku, Jain
and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Distinct fingerprints are
therefore joined on each block, and the distance is verified within the resulting buckets. An
oversized bucket, caused by a large corpus or a text with many near-duplicates, is split by the same
rule on the bits where its members still differ. No match is lost and no task gets a large group.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from templatelens.llm.frames import skew_join, row_key, replicate_rows
from templatelens.llm.tasks import iter_texts, to_utf8_bytes, iter_word_chunks
from templatelens.operators.graphs import connected_components
from templatelens.operators.joins import Lookup
from templatelens.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 1024

_SEED = 42
_BUCKETS_PER_BATCH = 1024
_BUCKET_KEYS = ["free_bits", "shared_bits"]


def fingerprint(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half of the shingles, including duplicates,
    with A-Z lower-cased. A text shorter than a shingle is treated as a single shingle, and a text
    with no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_texts(texts)], pa.int64()
        )

    return simhash(to_utf8_bytes(column)).alias("fingerprint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, where edges connect
    fingerprints that differ in at most ``max_distance`` bits.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are also matched, but ``component_id`` is null only if every id
    in the component is null. Long texts are not truncated. Empty input produces an empty result.
    """
    fingerprints = stage(docs.select("doc_id", fingerprint("text", shingle_words)))
    grouped = stage(_group_fingerprints(fingerprints, F.col("doc_id"), max_distance))
    representatives = (
        grouped.groupBy("group")
        .agg(
            F.min("first").alias("component_id"),
            F.count("*").alias("n_facts"),
            F.sum("n_rows").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    labels = skew_join(grouped, stage(representatives), "group").selectExpr(
        "fingerprint", "component_id", "n_rows AS n_facts"
    )
    return skew_join(fingerprints, stage(labels), "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the row.
    """
    fingerprints = stage(
        docs.select("doc_id", row_key(), fingerprint("text", shingle_words))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key")
    representatives = (
        _group_fingerprints(fingerprints, sort_key, max_distance)
        .groupBy("group")
        .agg(F.min("first").alias("row"))
    )
    return replicate_rows(
        docs, fingerprints, representatives.selectExpr("row.row_key", "1L AS copies")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connectivity as all near-duplicate pairs.

    Each bucket emits fewer edges than it has members. ``fingerprint`` values must be distinct.
    """
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError(
            "max_distance must not be negative, nor 2 ** max_distance > bucket_limit"
        )
    masks = fingerprints.sparkSession.range(1).select(
        _leave_one_block_out_masks("-1L", max_distance)
    )
    free_bits = F.explode(F.lit(masks.first()[0]).cast("array<long>")).alias(
        "free_bits"
    )
    members = fingerprints.select("fingerprint", free_bits)
    members_by_depth = []
    for depth in count():
        members = members.selectExpr("*", "fingerprint & ~free_bits AS shared_bits")
        oversized_buckets = Lookup(
            members.groupBy(*_BUCKET_KEYS)
            .agg(
                F.expr("count(*) AS n"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS v"),
            )
            .filter(f"n > {bucket_limit}")
            .select(
                *_BUCKET_KEYS,
                _leave_one_block_out_masks("v", max_distance).alias("finer"),
            ),
            _BUCKET_KEYS,
        )
        within_limit = oversized_buckets.join(
            members, "left_anti", spread_by="fingerprint"
        )
        members_by_depth.append(within_limit.withColumn("depth", F.lit(depth)))
        if oversized_buckets.entries.isEmpty():
            break
        over_limit = oversized_buckets.join(members, spread_by="fingerprint")
        members = stage(
            over_limit.selectExpr(
                "fingerprint", "explode(finer) AS free_bits"
            ).distinct()
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BUCKETS_PER_BATCH):
                yield _link_within_buckets(
                    batch.column(0).slice(start, _BUCKETS_PER_BATCH), max_distance
                )

    return (
        reduce(DataFrame.unionByName, members_by_depth)
        .groupBy("depth", *_BUCKET_KEYS)
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("bucket"))
        .filter("size(bucket) > 1")
        .select("bucket")
        .mapInArrow(generate_edges, "source long, target long")
    )


def _group_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return ``group``, ``n_rows`` and the minimum sort key (``first``) per ``fingerprint``."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        stage(find_spanning_edges(distinct, max_distance))
    )
    return distinct.join(components, F.expr("fingerprint = node"), "left").selectExpr(
        "fingerprint", "coalesce(component, fingerprint) AS group", "n_rows", "first"
    )


def _leave_one_block_out_masks(bits: str, max_distance: int) -> Column:
    """Return one mask per block, containing the set ``bits`` outside that block.

    The set bits are assigned round-robin to ``max_distance + 1`` blocks.
    """
    positions = f"filter(sequence(0, 63), p -> getbit({bits}, p) = 1)"
    positions_per_mask = (
        f"filter({positions}, (p, i) -> i % {max_distance + 1} <> {block})"
        for block in range(max_distance + 1)
    )
    masks = (
        f"aggregate({mask_positions}, 0L, (mask, p) -> mask | shiftleft(1L, p))"
        for mask_positions in positions_per_mask
    )
    return F.expr(f"array({', '.join(masks)})")


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2), "little", signed=True
    )


def _iter_shingle_chunks(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield all shingles in chunks, carrying each chunk's trailing words over to the next."""
    words, n_words = [], 0
    for chunk in iter_word_chunks(text):
        words, n_words = words[max(len(words) - size + 1, 0) :] + chunk, n_words + len(
            chunk
        )
        yield zip(*(words[start:] for start in range(size)))
    if 0 < n_words < size:
        yield [words]


def _link_within_buckets(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket, and link each member to its union-find root."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
            np.uint64
        )
        matches = left[np.bitwise_count(differing_bits) <= max_distance]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            left_roots = roots[matches]
            right_roots = roots[matches + offset]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(ancestors := roots[roots], roots):
                roots = ancestors
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"source": fingerprints[non_roots], "target": fingerprints[roots[non_roots]]}
    )
