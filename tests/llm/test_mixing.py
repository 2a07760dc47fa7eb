"""Tests for source mixing against hand-computed targets and a sequential reference sampler."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from templatelens.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents, make_edge_case_rows

MIXTURE = MixtureConfig((5, 2, 1), budget=1.5)


def make_text(n_words):
    return "w\t" * n_words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["", "Z", "é", "😀", "\uffff", "~", None]
    rows = [
        (n, make_text(rng.randrange(1, 60)), rng.choice(sources)) for n in range(600)
    ]
    return [
        *rows,
        *make_edge_case_rows(),
        rows[0],
        (700, None, "silent"),
        (701, make_text(50_000), "hot"),
    ]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 30, "b": 100, None: 60}
    docs_df = make_documents(
        spark, [(size, make_text(size), source) for source, size in sizes.items()]
    )
    # With a 300-word budget, B is capped first; redistribution caps the null source, then "a".
    assert_same_rows(
        plan_mix(docs_df, MIXTURE).select("source", "source_size", "target", "taken"),
        [
            ("B", 10, 20.0, 20),
            ("a", 30, 60.0, 60),
            ("b", 100, 100.0, 100),
            (None, 60, 120.0, 120),
        ],
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = make_documents(
        spark, [(n, make_text(10), ["a", "b", None][n % 3]) for n in range(30)]
    )
    plan_df = plan_mix(
        docs_df, MixtureConfig({"a": 0.75, None: 0.25, "absent": 9}, budget=0.4)
    )
    assert_same_rows(
        plan_df.groupBy("source").sum("taken"), [("a", 90), ("b", 0), (None, 30)]
    )


def test_sample_matches_sequential_reference_and_approximates_targets(spark, rows):
    stratum = F.expr("coalesce(concat('+', source), '~')")
    plan = (
        plan_mix(make_documents(spark, rows), MIXTURE)
        .withColumns(
            {
                "lot": F.xxhash64(F.lit(0), "doc_id"),
                "offset": F.xxhash64(F.lit(0), stratum),
            }
        )
        .collect()
    )
    assert len(plan) == len(rows)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in plan if row.source == source), key=lambda r: (r.size, r.lot)
        )
        assert (
            source_rows[0].source_size
            == sum(row.size for row in source_rows)
            >= target / 2
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= source_rows[-1].size
        )
        rate = target / max(source_rows[0].source_size, 1)
        offset = source_rows[0].offset % 10**12 / 10**12
        expected_copies = Counter()
        actual_copies = Counter()
        for i, row in enumerate(source_rows):
            expected_copies[row.doc_id] += int(offset + (i + 1) * rate) - int(
                offset + i * rate
            )
            actual_copies[row.doc_id] += row.copies
            assert row.taken == row.copies * row.size and row.copies <= 2
        assert actual_copies == expected_copies


def test_mix_emits_planned_copies_regardless_of_partitioning(spark, rows):
    docs_df = make_documents(spark, rows[::-1], partitions=5)
    plan = plan_mix(make_documents(spark, rows), MIXTURE).collect()
    mixed_rows = collect_rows(mix_sources(docs_df, MIXTURE))
    assert set(mixed_rows) <= set(collect_rows(docs_df))
    expected_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row[0] for row in mixed_rows) == expected_copies


def test_handles_empty_input_and_null_text(spark):
    assert plan_mix(make_documents(spark, []), MIXTURE).collect() == []
    plan_df = plan_mix(make_documents(spark, [(1, None, None)]), MIXTURE)
    assert_same_rows(plan_df, [(1, 0, 0, 0.0, 0, 0, None)])


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -2}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
