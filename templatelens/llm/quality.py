"""Score and filter documents by their likelihood under trusted text relative to the full corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted documents and another on the full corpus (Xie et al., "Data selection for language
models via importance resampling", 2023). A document's score is its mean log-likelihood ratio per
n-gram, which is compared with a fixed threshold. Only bucket counts are shuffled, never texts.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from templatelens.llm.tasks import (
    SPLIT_BYTES,
    iter_texts,
    pieces,
    iter_batch_slices,
    to_utf8_bytes,
    iter_word_chunks,
)

# With many more buckets, a text with thousands of duplicates would dominate its own buckets and
# score low.
N_BUCKETS = 2**14
# Drop a document if its typical n-gram is under 3/4 as likely in trusted text as in the corpus.
MIN_SCORE = math.log(0.75)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_PSEUDO_COUNT = 8
_SYMBOLS = b"#*$%&|<>"
_WINDOW = np.ones(3, np.uint8)
_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A token is a run of bytes of one class: 1 for letters, digits and non-ASCII, 2 for punctuation.
_BYTE_CLASSES = np.array(
    [
        0 if bytes([b]).isspace() else 1 if b > 127 or chr(b).isalnum() else 2
        for b in range(256)
    ],
    np.uint8,
)


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``trusted`` to that in ``corpus``.

    Both inputs are counted in full. They get proportionally equal smoothing, so a bucket with too
    few observations has a log ratio near zero. If either input has no text, all values are zero.
    """
    trusted_counts = _bucket_counts(trusted, n_buckets)
    corpus_counts = _bucket_counts(corpus, n_buckets)
    if not trusted_counts.any() or not corpus_counts.any():
        return np.zeros(n_buckets)
    expected_counts = corpus_counts * (trusted_counts.sum() / corpus_counts.sum())
    return np.log((trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the quality metrics and filter result for every row of ``docs``.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by repeated trigrams. ``base_failed`` flags texts with fewer than
    :data:`MIN_WORDS` words or more than :data:`MAX_REPEAT_PERCENT` percent repeated words. Other
    rows are ``kept`` if their ``score`` is at least ``min_score``.

    Null and empty texts get zero counts and a zero score, and are not kept. Long texts are not
    truncated. Duplicate rows and rows with a null or duplicate ``doc_id`` are evaluated like any
    other. Empty input produces an empty result.
    """
    metric_columns = F.inline(F.array(_compute_metrics(docs, log_ratios)))
    metrics = docs.select("doc_id", metric_columns)
    return metrics.select(
        "doc_id",
        *_METRICS,
        _fails_base_rules(metrics).alias("base_failed"),
        _passes_quality_filter(metrics, min_score).alias("kept"),
        "score",
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, with all columns and no shuffle."""
    return docs.filter(
        _passes_quality_filter(_compute_metrics(docs, log_ratios), min_score)
    )


def _fails_base_rules(metrics: Column | DataFrame) -> Column:
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _passes_quality_filter(metrics: Column | DataFrame, min_score: float) -> Column:
    return ~_fails_base_rules(metrics) & (metrics["score"] >= min_score)


def _compute_metrics(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf(", ".join([*(f"{name} long" for name in _METRICS), "score double"]))
    def measure_quality(texts: pa.Array) -> pa.Array:
        counts = np.array([_count(text) for text in iter_texts(texts)], np.int64)
        batch_slices = iter_batch_slices(texts, SPLIT_BYTES)
        scores = np.concatenate(
            [
                _compute_scores(*batch_slice, broadcast_ratios.value)
                for batch_slice in batch_slices
            ]
        )
        return pa.StructArray.from_arrays([*counts.T, scores], [*_METRICS, "score"])

    return measure_quality(to_utf8_bytes("text"))


def _count(text: bytes) -> tuple[int, ...]:
    count_words = _count_words_vectorized if len(text) > SPLIT_BYTES else _count_words
    n_words, word_chars, is_repeated = count_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        n_words,
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        np.count_nonzero(np.convolve(is_repeated, _WINDOW)) if len(is_repeated) else 0,
    )


def _count_words(text: bytes) -> tuple[int, int, Sequence[bool]]:
    """Return the word count, code points in words, and a repeated-trigram mask (empty if none)."""
    words = text.split()
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    if len(trigram_counts) >= len(words) - 2:
        return len(words), _count_code_points(words), ()
    frequencies = np.fromiter(
        map(trigram_counts.get, zip(words, words[1:], words[2:])), np.int64
    )
    return len(words), _count_code_points(words), frequencies > 1


def _count_words_vectorized(text: bytes) -> tuple[int, int, Sequence[bool]]:
    """Like :func:`_count_words`, but sort trigrams of word ids to avoid an object per word."""
    vocabulary = defaultdict(count().__next__)
    id_chunks = []
    word_chars = 0
    for chunk in iter_word_chunks(text):
        id_chunks.append(
            np.fromiter(map(vocabulary.__getitem__, chunk), np.uint32, len(chunk))
        )
        word_chars += _count_code_points(chunk)
    vocabulary.clear()
    word_ids = np.concatenate(id_chunks)
    trigrams = (word_ids[:-2], word_ids[1:-1], word_ids[2:])
    order = np.lexsort(trigrams)
    equals_next = np.all([np.diff(column[order]) == 0 for column in trigrams], axis=0)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    return len(word_ids), word_chars, is_repeated


def _count_code_points(words: list[bytes]) -> int:
    return len(b"".join(words).decode(errors="replace"))


def _compute_scores(
    data: np.ndarray, offsets: np.ndarray, log_ratios: np.ndarray
) -> np.ndarray:
    totals, n_ngrams = np.zeros((2, len(offsets) - 1))
    for text_indices, buckets in _hash_ngrams(data, offsets, len(log_ratios)):
        totals += np.bincount(text_indices, log_ratios[buckets], len(totals))
        n_ngrams += np.bincount(text_indices, minlength=len(totals))
    return totals / np.maximum(n_ngrams, 1)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch.column(0), SPLIT_BYTES):
                for _, buckets in _hash_ngrams(*batch_slice, n_buckets):
                    counts += np.bincount(buckets, minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(to_utf8_bytes("text")).mapInArrow(
        count_ngrams, "bucket long, n long"
    )
    totals = np.zeros(n_buckets, np.int64)
    for bucket, n in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = n
    return totals


def _hash_ngrams(
    data: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every unigram and bigram, one chunk at a time."""
    text_indices = np.empty(0, np.int64)
    hashes = np.empty(0, np.uint64)
    for chunk_text_indices, unigrams in _hash_tokens(data, offsets):
        text_indices = np.append(text_indices[-1:], chunk_text_indices)
        hashes = np.append(hashes[-1:], unigrams)
        is_bigram = text_indices[1:] == text_indices[:-1]
        bigrams = (hashes[:-1] * _PAIR_MULTIPLIER + hashes[1:])[is_bigram]
        buckets = (np.concatenate([unigrams, bigrams]) >> 32) * n_buckets >> 32
        yield np.concatenate(
            [chunk_text_indices, text_indices[1:][is_bigram]]
        ), buckets.view(np.int64)


def _hash_tokens(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index and hash of every token, in chunks. A long text spans several chunks."""
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    end = 0
    while end < len(data):
        start = end
        end = min(end + SPLIT_BYTES, len(data))
        end += is_boundary[end:].argmax()
        boundaries = start + np.flatnonzero(is_boundary[start : end + 1])
        is_token = byte_classes[boundaries[:-1]] > 0
        tokens = pieces(data, boundaries).filter(is_token).dictionary_encode()
        distinct_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct_tokens), np.uint64)
        n_tokens = np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
        yield np.repeat(np.arange(len(n_tokens)), n_tokens), hashes[
            tokens.indices.to_numpy()
        ]
