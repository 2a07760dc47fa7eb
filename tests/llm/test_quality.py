"""Tests for quality metrics against brute force, and for filter accuracy on held-out documents."""

import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from templatelens.llm import quality, recipe
from templatelens.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_prose

ZERO_WEIGHTS = np.zeros(16)


def compute_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def compute_hash_buckets(text, n_buckets):
    tokens = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+", (text or "").encode()
    )
    unigram_hashes = [xxh3_64_intdigest(token) for token in tokens]
    bigram_hashes = [
        (a * 0x9E3779B97F4A7C15 + b) % 2**64
        for a, b in zip(unigram_hashes, unigram_hashes[1:])
    ]
    return [(value >> 32) * n_buckets >> 32 for value in unigram_hashes + bigram_hashes]


def test_counts_match_brute_force(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(distinct_words)),
        (2, " ".join(distinct_words[:49])),
        (3, " ".join(distinct_words[:30] + ["x"] * 30)),
        (4, " ".join(distinct_words[:30] + ["x"] * 31)),
        (5, "a b c\n \na b c\n \na b c\r\n<b> & #1 | 5% $*"),
        (6, generate_prose(1, 450_000)),
    ]
    evaluated_df = quality.evaluate_quality(
        make_documents(spark, rows), ZERO_WEIGHTS
    ).drop("score")
    expected = [(doc_id, *compute_quality_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(evaluated_df, [(*row, not row[-1]) for row in expected])
    assert [row[-1] for row in expected[-6:-2]] == [False, True, False, True]


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(spark):
    rows = [*make_edge_case_rows(), *((n, generate_prose(n)) for n in range(6))]
    trusted = rows[-3:]
    log_ratios = quality.fit_log_ratios(
        make_documents(spark, trusted), make_documents(spark, rows), 97
    )
    target, raw = (
        np.bincount(
            [b for _, text in corpus for b in compute_hash_buckets(text, 97)],
            minlength=97,
        )
        for corpus in (trusted, rows)
    )
    smoothing = 8 / target.sum()
    expected = np.log(
        (target / target.sum() + smoothing) / (raw / raw.sum() + smoothing)
    )
    assert log_ratios == pytest.approx(expected)
    assert_same_rows(
        quality.evaluate_quality(make_documents(spark, rows), log_ratios).select(
            "doc_id", "n_words", "score"
        ),
        [
            (
                doc_id,
                compute_quality_counts(text or "")[0],
                float(np.mean(list(expected[buckets]) or [0.0])),
            )
            for doc_id, text in rows
            for buckets in [compute_hash_buckets(text, 97)]
        ],
    )


def test_filter_separates_unseen_clean_and_low_quality_documents(spark):
    clean = [(n, generate_prose(n)) for n in range(60)]
    low_quality = [
        (n, generate_prose(n).replace(" ", sep))
        for n, sep in enumerate([" | ", "$$$ "] * 3, 100)
    ]
    docs_df = make_documents(
        spark, [*clean, *low_quality, clean[-1], *make_edge_case_rows()]
    )
    labels = [(n, 1, None if n % 2 else 0) for n in range(25)]
    labels += [(100, 1, 1), (101, None, 0), (102, 0, 0), (None, 1, 0), (0, 1, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    filtered_df = quality.drop_low_quality(
        docs_df, recipe.fit_quality_model(docs_df, labels)
    )
    assert_same_rows(filtered_df, collect_rows(docs_df.filter("doc_id < 100")))


@pytest.mark.parametrize("max_trusted", [recipe.MAX_TRUSTED_DOCS, 80])
def test_held_out_accuracy(spark, sample, max_trusted):
    docs_df, labels_df = (
        read_table(spark, sample.path, name) for name in ("documents", "labels")
    )
    model = recipe.fit_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_trusted
    )
    evaluated_df = quality.evaluate_quality(docs_df, model)
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(held_out_df.select("quality", "kept")))
    assert (
        confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
        and confusion_matrix[1, True] > 100
    )
    assert (
        confusion_matrix[0, False] >= 19 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_empty_input_produces_zero_log_ratios_and_no_rows(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(spark, [(1, generate_prose(1))])
    log_ratios = quality.fit_log_ratios(empty_df, docs_df)
    assert not log_ratios.any()
    assert quality.drop_low_quality(docs_df, log_ratios).count() == 1
    assert quality.evaluate_quality(empty_df, log_ratios).collect() == []
