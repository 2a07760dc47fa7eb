"""Importance resampling matches a pure-Python reference and selects documents similar to the target."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from templatelens.llm import jobs, recipe
from templatelens.llm.resampling import (
    ResamplingConfig,
    kl_divergence,
    rank_by_importance,
    resample,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_prose,
)

ROWS = [
    *((doc_id, generate_prose(doc_id, 5 + doc_id % 60)) for doc_id in range(150)),
    *[(77, generate_prose(77, 5 + 77 % 60))] * 3,
    (200, generate_prose(1, 100_000)),
    (201, "A_b-C.d  --  É é 0x1F z" * 9),
    (None, generate_prose(3, 40)),
    *make_edge_case_rows(),
]
TARGET = [
    generate_prose(500, 80),
    generate_prose(500, 80),
    generate_prose(501, 30),
    *EDGE_CASE_TEXTS,
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_reference_ranks(rows, target, settings):
    def hash_ngrams(text):
        words = tokenize(text)
        return [
            zlib.crc32(" ".join(words[start : start + size]).encode())
            % settings.buckets
            for size in range(1, settings.max_words + 1)
            for start in range(len(words) - size + 1)
        ]

    features = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + settings.buckets
    target_total = target_counts.total() + settings.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    results, eligible = [], []
    for (doc_id, text), buckets in zip(rows, features):
        hash_input = f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
        uniform = (int(hashlib.sha256(hash_input).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(log_ratios[bucket] for bucket in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        results.append([doc_id, len(buckets), weight, score, None])
        if len(tokenize(text)) >= settings.min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * settings.percent // 100], 1):
        row[4] = rank
    return results


def make_documents_df(spark, texts):
    return make_documents(spark, list(enumerate(texts)))


@pytest.mark.parametrize(
    ("settings", "target"),
    [
        (recipe.RESAMPLING, TARGET),
        (ResamplingConfig(max_words=3, buckets=200, min_words=0, percent=100), TARGET),
        (ResamplingConfig(buckets=100_000, percent=37, seed=5), []),
        (ResamplingConfig(percent=0), TARGET),
    ],
)
def test_ranks_match_reference(spark, settings, target):
    ranked_df = rank_by_importance(
        make_documents(spark, ROWS), make_documents_df(spark, target), settings
    )
    assert_same_rows(ranked_df, compute_reference_ranks(ROWS, target, settings))


def test_score_ties_are_broken_by_smallest_id(spark):
    rows = [(doc_id, "same words") for doc_id in range(4000)]
    settings = ResamplingConfig(min_words=1, percent=30)
    expected = compute_reference_ranks(rows, TARGET, settings)
    assert len({row[3] for row in expected if row[4]}) < 1100
    ranked_df = rank_by_importance(
        make_documents(spark, rows), make_documents_df(spark, TARGET), settings
    )
    assert_same_rows(ranked_df, expected)


def test_resample_approximates_target_distribution_and_preserves_columns(spark):
    def generate_target_text(seed):
        return generate_prose(seed, 60).replace("a", "y").replace("o", "w")

    rows = [
        (n, generate_target_text(n) if n % 10 == 0 else generate_prose(n, 60))
        for n in range(200)
    ]
    docs_df = make_documents(spark, rows)
    sampled_df = resample(
        docs_df, make_documents_df(spark, map(generate_target_text, range(900, 1000)))
    )
    assert_same_rows(sampled_df, docs_df.filter("doc_id % 10 = 0").collect())
    held_out_df = make_documents_df(spark, map(generate_target_text, range(2000, 2100)))
    settings = ResamplingConfig(1, 1000)
    assert kl_divergence(sampled_df, held_out_df, settings) < kl_divergence(
        docs_df, held_out_df, settings
    )


def test_kl_divergence_matches_formula_and_is_zero_for_equal_distributions(spark):
    settings = ResamplingConfig(max_words=1, buckets=2)
    target_df = make_documents_df(spark, ["a a", None, ""])
    expected = 3 / 4 * math.log(3 / 2) + 1 / 4 * math.log(1 / 2)
    assert kl_divergence(
        make_documents_df(spark, []), target_df, settings
    ) == pytest.approx(expected)
    assert kl_divergence(make_documents_df(spark, ["A", "A"]), target_df, settings) == 0


def test_empty_table_returns_no_rows(spark):
    assert (
        rank_by_importance(
            make_documents(spark, []), make_documents_df(spark, TARGET)
        ).collect()
        == []
    )


@pytest.mark.parametrize("unfit", [{"max_words": 0}, {"buckets": 0}, {"percent": 101}])
def test_rejects_invalid_settings(unfit):
    with pytest.raises(ValueError):
        ResamplingConfig(**unfit)


def test_job_matches_reference_on_sample_documents(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    target = [row["text"] for row in sample.rows("benchmark")]
    result_df = jobs.importance_sample(spark, sample.path)
    assert_same_rows(
        result_df, compute_reference_ranks(rows, target, recipe.RESAMPLING)
    )
