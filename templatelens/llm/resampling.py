"""Select the subset of a corpus that best matches a target dataset, using importance resampling.

This follows Xie et al., "Data selection for language models via importance resampling" (2023).
Target and corpus are modelled as bags of hashed word n-grams. A document's weight is its
log-likelihood ratio, and taking the top weights after adding Gumbel noise samples without
replacement. Weights are integer thousandths, so results do not depend on summation order.

Here a word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
Separators are collapsed to single spaces, which makes every n-gram a substring of the text, and an
overlapping regex scan passes those substrings directly to CRC-32. Texts are scanned once and never
shuffled: their bucket ids are staged, then reused for both counting and weighting.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.llm.draws import random_draws
from templatelens.llm.frames import row_key, replicate_rows, with_prefix_sum
from templatelens.llm.tasks import iter_texts, iter_batch_slices, to_utf8_bytes
from templatelens.session import stage

_SCALE = 1000
_QUANTILE_ACCURACY = 1000
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    Features are n-grams of 1 to ``max_words`` words. Of the documents with at least ``min_words``
    words, ``percent`` percent are sampled.
    """

    max_words: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_words < 1
            or not 1 <= self.buckets <= 2**22
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                "need max_words of 1 or more, 1 to 2**22 buckets and 0 to 100 percent"
            )

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest dtype that can hold a bucket id."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")


def rank_by_importance(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` per row of ``docs``.

    ``weight`` sums the log ratios of a document's features, and ``score`` adds Gumbel noise.
    ``rank`` numbers the sampled documents from 1 by descending score, and is null for the rest.
    Ties are broken by ascending id, nulls last.

    Null and empty texts have no features and a weight of 0. Long texts are not truncated. Duplicate
    rows in either table are counted each time, and duplicate documents are ranked separately. An
    empty ``target`` is treated as uniform over buckets, and empty ``docs`` produce no rows.
    """
    ranked = _with_rank(_score_documents(docs, target, config), config)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows sampled by :func:`rank_by_importance`, with all their columns."""
    scored = _score_documents(docs, target, config, row_key())
    sampled = _with_rank(scored, config).filter("rank IS NOT NULL")
    return replicate_rows(docs, scored, sampled.selectExpr("row_key", "1L AS copies"))


def kl_divergence(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> float:
    """Return the Kullback-Leibler divergence ``KL(target || docs)`` over features, in nats.

    The reduction in divergence from a corpus to its sample shows whether resampling worked, without
    training a model. Bucket counts use add-one smoothing, so an empty table is treated as uniform.
    Texts and duplicate rows are handled as in :func:`rank_by_importance`.
    """
    features = _extract_features(config).alias("features")
    smoothed_counts = (
        _bucket_counts(df.select(features), config) + 1 for df in (target, docs)
    )
    target_probs, doc_probs = (counts / counts.sum() for counts in smoothed_counts)
    return float(target_probs @ np.log(target_probs / doc_probs))


def _score_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig, *extra_columns: Column
) -> DataFrame:
    features = _extract_features(config).alias("features")
    corpus = stage(docs.select("doc_id", *extra_columns, features))
    log_ratios = _compute_log_ratios(
        _bucket_counts(target.select(features), config), _bucket_counts(corpus, config)
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("long")
    def compute_weight(packed: pa.Array) -> pa.Array:
        sums = []
        for buckets, offsets in _unpack_features(packed, config):
            sums.append(
                np.diff(np.append(0, broadcast_ratios.value[buckets].cumsum())[offsets])
            )
        return pa.array(np.concatenate(sums))

    uniform = f"({random_draws(config.seed, 'doc_id', 1)}[0] + 0.5D) / {2**32}D"
    score_exprs = alias_expressions(
        n_words="features.n_words",
        n_features="features.n_features",
        score=f"weight + floor(-{_SCALE} * ln(-ln({uniform})))",
        row_no="monotonically_increasing_id()",
    )
    weighted = corpus.withColumn("weight", compute_weight("features.buckets"))
    return stage(weighted.selectExpr("* EXCEPT (features)", *score_exprs))


def _extract_features(config: ResamplingConfig) -> Column:
    """Extract the word count, feature count and packed feature bucket ids from ``text``."""

    @F.arrow_udf("struct<n_words: long, n_features: long, buckets: binary>")
    def scan_ngrams(texts: pa.Array) -> pa.Array:
        repeated_spaces = regex.compile(b"  +")
        ngram_patterns = [
            regex.compile(
                rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * n_extra_words + rb"(?![^ ])"
            )
            for n_extra_words in range(config.max_words)
        ]
        rows = []
        for text in iter_texts(texts):
            normalized = repeated_spaces.sub(b" ", text.translate(_WORD_BYTES)).strip(
                b" "
            )
            matches = chain.from_iterable(
                pattern.finditer(normalized, overlapped=True)
                for pattern in ngram_patterns
            )
            hashes = np.fromiter(
                map(zlib.crc32, map(regex.Match.group, matches)), np.uint32
            )
            buckets = (hashes % config.buckets).astype(config.bucket_type)
            rows.append(
                (
                    normalized.count(b" ") + bool(normalized),
                    len(buckets),
                    buckets.tobytes(),
                )
            )
        fields = {
            "n_words": pa.int64(),
            "n_features": pa.int64(),
            "buckets": pa.binary(),
        }
        return pa.array(rows, pa.struct(fields))

    return scan_ngrams(to_utf8_bytes("text"))


def _unpack_features(
    packed: pa.Array, config: ResamplingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket ids of each batch slice, along with each document's offset into them."""
    dtype = config.bucket_type
    return (
        (data.view(dtype), offsets // dtype.itemsize)
        for data, offsets in iter_batch_slices(packed)
    )


def _bucket_counts(features_df: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Count the features in each bucket. Each task pre-aggregates to one row per bucket."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(config.buckets, np.int64)
        for batch in batches:
            for buckets, _ in _unpack_features(batch["buckets"], config):
                totals += np.bincount(buckets, minlength=config.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = features_df.select("features.buckets").mapInArrow(
        count_features, "bucket long, n long"
    )
    aggregated = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(config.buckets, np.int64)
    counts[aggregated["bucket"].to_numpy()] = aggregated["n"].to_numpy()
    return counts


def _compute_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log probability ratio in thousandths, with add-one smoothing."""
    target_counts = target_counts + 1
    corpus_counts = corpus_counts + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _with_rank(scored: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Add ``rank``, sorting only the rows that score at or above a conservative quantile cutoff."""
    is_eligible = f"n_words >= {config.min_words}"
    quantile = max(1 - config.percent / 100 - 2 / _QUANTILE_ACCURACY, 0.0)
    cutoff_expr = (
        f"coalesce(approx_percentile(score, {quantile!r}D, {_QUANTILE_ACCURACY}), 0)"
    )
    n_eligible, cutoff = (
        scored.filter(is_eligible).selectExpr("count(*)", cutoff_expr).first()
    )
    is_candidate = f"{is_eligible} AND score >= {cutoff}"
    ranking_exprs = alias_expressions(
        one="1L", loss="-score", lacks_id="doc_id IS NULL"
    )
    candidates = scored.filter(is_candidate).selectExpr("*", *ranking_exprs)
    sort_keys = ["loss", "lacks_id", "doc_id", "n_features", "row_no"]
    rank = f"IF(total_before < {n_eligible * config.percent // 100}, total_before + 1, NULL)"
    return (
        with_prefix_sum(candidates, "one", sort_keys)
        .selectExpr(*scored.columns, *alias_expressions(rank=rank))
        .unionByName(scored.filter(f"NOT ({is_candidate})"), allowMissingColumns=True)
    )
