"""Match a corpus against more items than fit in one task, using two scans for any item count.

The items stay distributed across the cluster in blocks. The first scan hashes each text's word
n-grams and keeps those that pass a Bloom filter of all pieces. Only these hits are joined to the
pieces, which gives the candidate windows for each block. The second scan extracts those windows as
excerpts, which are cogrouped with their block and verified exactly in tasks of bounded size.

Only the Bloom filter is collected to the driver. Its size is capped; a more saturated filter lets
more false positives into the join, but never drops a match.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from templatelens.llm.frames import broadcast_if_small, row_key
from templatelens.llm.piece_matching import (
    PieceIndex,
    MatchTolerance,
    merge_spans,
    tokenize_words,
)
from templatelens.llm.tasks import (
    iter_texts,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)
from templatelens.operators.joins import Lookup
from templatelens.session import stage

MAX_FILTER_BYTES = 32 * 1024**2
# One task verifies about this many bytes of excerpts against one block of items.
TASK_BYTES = 32 * 1024**2

_FILTER_BYTES_PER_PIECE = 8
_BITS_PER_PIECE = 5
# Longer pieces are routed by a prefix of this many words, which every exact match also contains.
_HASHED_WORDS = 5
# Hit offsets are bucketed into cells of this many words, so that nearby hits share a row.
_CELL_WORDS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCH_FIELDS = ("row_no", "item_no", "item_id", "distance", "item_words", "end_word")


class _PieceBloomFilter(NamedTuple):
    """A blocked Bloom filter (one 64-bit slot per hash) and the n-gram lengths it covers."""

    slots: np.ndarray
    lengths: list[int]

    def hits(self, words: list[str]) -> list[tuple[int, int]]:
        """Return the ``(hash, cell)`` of each n-gram in ``words`` that may match a piece."""
        candidates = set()
        ngram_hashes = _hash_ngrams(words)
        for hashes in (ngram_hashes[length - 1] for length in self.lengths):
            slots, masks = _places(hashes, len(self.slots))
            starts = np.flatnonzero(self.slots[slots] & masks == masks)
            candidates.update(
                zip(hashes[starts].tolist(), (starts // _CELL_WORDS).tolist())
            )
        return list(candidates)


def find_routed_matches(
    docs_df: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return all item matches, with the ``doc_id`` and ``row_key`` of the matching document.

    ``items`` must be distinct and have ``item_id``, binary ``text`` and ``block`` columns.
    """
    items = stage(items.withColumn("item_no", F.monotonically_increasing_id()))
    pieces = stage(_pieces(items, tolerance))
    excerpts_df = stage(
        _extract_excerpts(docs_df, stage(_find_candidate_windows(docs_df, pieces)))
    )
    doc_keys_df = excerpts_df.select("row_no", "doc_id", "row_key").distinct()
    return (
        _verify_matches(excerpts_df, items, tolerance)
        .groupBy("row_no", "item_no")
        .agg(
            F.min(F.struct("distance", "end_word", "item_id", "item_words")).alias(
                "best"
            )
        )
        .join(doc_keys_df, "row_no")
        .select("doc_id", "row_key", "best.*")
    )


def _hash_ngrams(words: list[str]) -> list[np.ndarray]:
    """Return an array of n-gram hashes for each length from 1 to ``_HASHED_WORDS``."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    ngram_hashes = [word_hashes]
    for length in range(1, _HASHED_WORDS):
        ngram_hashes.append(
            ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[length:]
        )
    return [hashes.view(np.int64) for hashes in ngram_hashes]


def _places(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot index and bitmask for each hash."""
    masks = np.zeros(len(hashes), np.int64)
    for i in range(_BITS_PER_PIECE):
        masks |= 1 << (hashes >> 6 * i & 63)
    return (hashes >> 32) % n_slots, masks


def _pieces(items: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return each piece's ``hash``, ``lengths`` and maximum match length (``reach``) per block."""
    fields = ("hash", "length", "reach")

    def iter_pieces(text: bytes) -> Iterator[tuple[int, int, int]]:
        words = tokenize_words(text)
        ngram_hashes = _hash_ngrams(words)
        max_match_words = len(words) + tolerance.budget(len(words))
        for start, end in tolerance.pieces(len(words)):
            length = min(end - start, _HASHED_WORDS)
            yield ngram_hashes[length - 1][start], length, max_match_words

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in fields)}>>")
    def hash_pieces(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct(dict.fromkeys(fields, pa.int64())))
        return pa.array(
            [list(iter_pieces(text)) for text in iter_texts(texts)], arrow_type
        )

    return (
        items.select("block", F.inline_outer(hash_pieces("text")))
        .filter("hash IS NOT NULL")
        .groupBy("hash", "length", "block")
        .agg(F.max("reach").alias("reach"))
        .groupBy("hash")
        .agg(
            F.collect_set("length").alias("lengths"),
            F.collect_list(F.struct("block", "reach")).alias("blocks"),
        )
    )


def _build_bloom_filter(pieces: DataFrame) -> Callable[[], _PieceBloomFilter]:
    lengths = "array_distinct(flatten(collect_set(lengths)))"
    n_pieces, lengths = pieces.selectExpr("count(*)", lengths).first()
    n_slots = max(min(n_pieces * _FILTER_BYTES_PER_PIECE, MAX_FILTER_BYTES) // 8, 1)

    def compute_slot_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, masks = _places(batch["hash"].to_numpy(), n_slots)
            yield pa.record_batch({"slot": slots, "mask": masks})

    masks_df = pieces.select("hash").mapInArrow(
        compute_slot_masks, "slot long, mask long"
    )
    merged_masks = (
        masks_df.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[merged_masks["slot"].to_numpy()] = merged_masks["mask"].to_numpy()
    return broadcast_with_worker_cache(
        pieces.sparkSession, _PieceBloomFilter, slots, lengths
    )


def _find_candidate_windows(docs_df: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the word ranges (``start``, ``end``) per ``row_key`` where a ``block`` may match."""
    get_bloom_filter = _build_bloom_filter(pieces)

    @F.arrow_udf("array<struct<hash: long, cell: long>>")
    def find_piece_hits(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"hash": pa.int64(), "cell": pa.int64()}))
        return pa.array(
            [
                get_bloom_filter().hits(tokenize_words(text))
                for text in iter_texts(texts)
            ],
            arrow_type,
        )

    keyed_df = docs_df.select(row_key(), to_utf8_bytes("text").alias("text"))
    hits_df = keyed_df.select(
        "row_key", F.inline_outer(find_piece_hits("text"))
    ).filter("hash IS NOT NULL")
    return (
        Lookup(pieces.drop("lengths"), ["hash"], is_stored=True)
        .join(stage(hits_df), spread_by="row_key")
        .selectExpr("row_key", "cell", "inline(blocks)")
        .groupBy("row_key", "block", "cell")
        .agg(
            F.expr(f"cell * {_CELL_WORDS} - max(reach) AS start"),
            F.expr(f"(cell + 1) * {_CELL_WORDS} + max(reach) AS end"),
        )
        .drop("cell")
    )


def _extract_excerpts(docs_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Extract the ``words`` in each row's merged windows. Duplicate rows differ in ``row_no``."""

    def iter_excerpts(
        text: bytes, windows: list[dict]
    ) -> Iterator[tuple[int, int, str]]:
        words = tokenize_words(text)
        spans_by_block = defaultdict(list)
        for window in windows:
            spans_by_block[window["block"]].append((window["start"], window["end"]))
        for block, spans in spans_by_block.items():
            for start, end in merge_spans(spans):
                yield block, start, " ".join(words[start:end])

    @F.arrow_udf("array<struct<block: long, start: long, words: string>>")
    def extract_batch(texts: pa.Array, window_lists: pa.Array) -> pa.Array:
        excerpt_type = pa.struct(
            {"block": pa.int64(), "start": pa.int64(), "words": pa.string()}
        )
        rows = [
            list(iter_excerpts(text, windows.as_py()))
            for text, windows in zip(iter_texts(texts), window_lists)
        ]
        return pa.array(rows, pa.list_(excerpt_type))

    windows_col = F.collect_list(F.struct("block", "start", "end")).alias("places")
    doc_windows_df = windows_df.groupBy("row_key").agg(windows_col)
    return (
        docs_df.select("doc_id", row_key(), to_utf8_bytes("text").alias("text"))
        .join(broadcast_if_small(doc_windows_df, entries=windows_df), "row_key")
        .withColumn("row_no", F.monotonically_increasing_id())
        .select(
            "doc_id",
            "row_key",
            "row_no",
            F.inline_outer(extract_batch("text", "places")),
        )
    )


def _verify_matches(
    excerpts_df: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Find the matches in each excerpt. Blocks with many excerpts are salted to bound task size."""

    def verify_block(block_items: pa.Table, excerpts: pa.Table) -> pa.Table:
        item_keys = zip(
            block_items["item_no"].to_pylist(), block_items["item_id"].to_pylist()
        )
        index = PieceIndex(zip(item_keys, iter_texts(block_items["text"])), tolerance)
        matches = [
            (row["row_no"], *item_key, distance, length, row["start"] + end)
            for row in excerpts.select(["row_no", "start", "words"]).to_pylist()
            for item_key, distance, length, end in index.matches(
                row["words"].split(" ")
            )
        ]
        rows = pa.array(matches, pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
        return pa.Table.from_struct_array(rows)

    def group_by_salted_block(df: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = df.join(salt_counts_df, "block").selectExpr(
            "* EXCEPT (n_shifts)", f"{salt_expr} AS shift"
        )
        return salted_df.groupBy("block", "shift")

    n_salts = F.expr(f"sum(octet_length(words)) DIV {TASK_BYTES} + 1 AS n_shifts")
    salt_counts_df = broadcast_if_small(
        stage(excerpts_df.groupBy("block").agg(n_salts))
    )
    cogrouped = group_by_salted_block(
        items, "explode(sequence(0, n_shifts - 1))"
    ).cogroup(
        group_by_salted_block(
            excerpts_df.drop("doc_id", "row_key"),
            "pmod(xxhash64(row_no, start), n_shifts)",
        )
    )
    return cogrouped.applyInArrow(
        verify_block, ", ".join(f"{name} long" for name in _MATCH_FIELDS)
    )
