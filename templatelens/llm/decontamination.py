"""Find documents that contain an exact or approximate match of a test set item.

Candidates are found by exact matches on item segments and verified by edit distance, so no match
within the tolerance is missed (:mod:`~templatelens.llm.piece_matching`). A test set that fits in
one block is broadcast and needs one scan of the corpus. Larger test sets need two scans
(:mod:`~templatelens.llm.piece_routing`).

An edit inserts, deletes or replaces one word. Here a word is a run of letters and digits or one
character of a script written without spaces; case, punctuation and spacing are ignored.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.llm.frames import broadcast_if_small, row_key
from templatelens.llm.piece_matching import PieceIndex, MatchTolerance, tokenize_words
from templatelens.llm.piece_routing import find_routed_matches
from templatelens.llm.tasks import (
    iter_texts,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)
from templatelens.session import stage

ERROR_PERCENT = 20
# Approximate maximum size of the items indexed by a single task.
BLOCK_BYTES = 4 * 1024**2

_MATCH_FIELDS = ("item_id", "distance", "item_words", "end_word")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = 1,
) -> DataFrame:
    """Return one row per matching pair from ``docs`` and ``items`` (``item_id``, ``text``).

    An item of ``item_words`` words matches if its edit distance to some span of the document is at
    most ``error_percent`` percent of its length, rounded down. ``distance`` is the minimum edit
    distance, and ``end_word`` is the word offset of the end of the first such span. Texts are never
    truncated. Null and empty texts match nothing. Items of any length are considered unless
    ``min_item_words`` is raised, but short ones must match exactly. Items are deduplicated; null
    and duplicate ids are passed through unchanged. If either input is empty, so is the result.
    """
    tolerance = MatchTolerance(error_percent, min_item_words)
    items, n_blocks = _assign_blocks(items)
    if n_blocks > 1:
        return find_routed_matches(docs, items, tolerance).select(
            "doc_id", *_MATCH_FIELDS
        )
    matches = docs.select("doc_id", F.inline_outer(_match_block(items, tolerance)))
    return matches.filter("distance IS NOT NULL")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = 1,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` matches, preserving all columns.

    With one block of items this is a plain filter. With several, the hashes of the contaminated
    rows are computed first, and an anti-join removes those rows in one more scan.
    """
    tolerance = MatchTolerance(error_percent, min_item_words)
    items, n_blocks = _assign_blocks(items)
    if n_blocks == 1:
        return docs.filter(F.size(_match_block(items, tolerance)) == 0)
    matched_keys = stage(
        find_routed_matches(docs, items, tolerance).select("row_key").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    return keyed_docs.join(
        broadcast_if_small(matched_keys), "row_key", "left_anti"
    ).select("row.*")


def _assign_blocks(items: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated items, each hashed to a ``block``, and the number of blocks."""
    items = items.select(
        F.col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).distinct()
    (total_bytes,) = items.selectExpr(
        "coalesce(sum(octet_length(text) + 16), 1)"
    ).first()
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    return (
        items.selectExpr("*", f"pmod(xxhash64(item_id, text), {n_blocks}) AS block"),
        n_blocks,
    )


def _match_block(block: DataFrame, tolerance: MatchTolerance) -> Column:
    """Broadcast one block of items and return an array column of their matches in ``text``."""
    items = [tuple(item) for item in block.select("item_id", "text").collect()]
    get_index = broadcast_with_worker_cache(
        block.sparkSession, PieceIndex, items, tolerance
    )

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
    )
    def match_items(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        return pa.array(
            [
                list(get_index().matches(tokenize_words(text)))
                for text in iter_texts(texts)
            ],
            arrow_type,
        )

    return match_items(to_utf8_bytes("text"))
