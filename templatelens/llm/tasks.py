"""Helpers for passing texts and models to Python workers with bounded memory."""

import re
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

SLICE_BYTES = 4 * 1024**2
# Limits how much text is split at once: words and tokens use tens of times its memory.
SPLIT_BYTES = 256 * 1024

_WHITESPACE_PATTERN = re.compile(rb"\s")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast :func:`text_or_empty` to binary, so Python skips UTF-8 decoding and validation."""
    return text_or_empty(column).cast("binary")


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts in a batch, copying one at a time."""
    return (text.as_py() for text in texts)


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield a text's words in chunks of about :data:`SPLIT_BYTES`, always at least one chunk."""
    start = 0
    while space := _WHITESPACE_PATTERN.search(text, start + SPLIT_BYTES):
        yield text[start : space.start()].split()
        start = space.end()
    yield text[start:].split()


def iter_batch_slices(
    texts: pa.Array, size: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a batch at text boundaries and yield ``(data, offsets)`` for each slice.

    The offsets mark the start of each text and the end of the last. A slice holds at most ``size``
    bytes (default :data:`SLICE_BYTES`), or a single text that exceeds that limit.
    """
    texts = texts.cast(pa.large_binary())
    size = size or SLICE_BYTES
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
        )
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]
        start = end


def pieces(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[..., Built], *data
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a function that tasks call to get ``build(*data)``.

    Python workers reuse broadcast values across tasks, so ``build`` runs only once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build
