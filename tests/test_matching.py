"""Renamed tables are detected, and the trained match model is accurate, reproducible and reusable."""

import random
from fractions import Fraction
from itertools import product

import pytest

from templatelens.operators.similarity import jaccard_similarity_join
from templatelens.plans import catalogs
from templatelens.sources.store import Store
from templatelens.sources.tables import read_table
from templatelens.warehouses.matching import train_match_model, score_pairs
from tests.comparing import assert_same_rows
from tests.models.values import fold, group_by


def find_similar_pairs(left, right):
    for (left_key, a), (right_key, b) in product(left.items(), right.items()):
        if 5 * len(a & b) >= 3 * len(a | b):
            yield *left_key, *right_key, len(a & b), len(a | b)


def area_under_roc(rows):
    positives, negatives = (
        [r.score for r in rows if r.is_same is label] for label in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a, b in product(positives, negatives))
    return u_statistic / len(positives) / len(negatives)


def test_rename_candidates_match_exhaustive_search(spark, data):
    def get_column_sets(name, *keys):
        tables = group_by(
            data.rows(name), lambda row: tuple(fold(row[key]) for key in keys)
        )
        return {
            table: {fold(row["column_name"]) for row in rows}
            for table, rows in tables.items()
        }

    def find_unmatched(tables, other_tables):
        names = {table[-1] for table in other_tables}
        return {
            table: columns
            for table, columns in tables.items()
            if table[-1] not in names
        }

    left = get_column_sets("left_columns", "table_schema", "table_name")
    right = get_column_sets(
        "right_columns", "table_catalog", "table_schema", "table_name"
    )
    pairs = find_similar_pairs(find_unmatched(left, right), find_unmatched(right, left))
    expected = [(*pair, pair[-2] / pair[-1]) for pair in pairs]
    assert_same_rows(catalogs.rename_candidates(spark, data.path), expected)


def test_jaccard_join_handles_varied_sizes_threshold_pairs_and_duplicates(spark):
    rng = random.Random(1)
    sides = [
        {(i,): set(rng.sample(range(10), rng.randint(1, 6))) for i in range(150)}
        | {(i,): {1, 2, 3} for i in range(150, 170)}
        for _ in range(2)
    ]
    # Worst case: pairs barely meet the threshold, and their shared items are the most frequent.
    for i in range(200, 600):
        items = range(i * 1000, i * 1000 + rng.randint(2, 140))
        n_unshared = 2 * len(items) // 5
        n_left_only = rng.choice([0, n_unshared, rng.randint(0, n_unshared)])
        sides[0][i,] = {*items[:n_left_only], *items[n_unshared:]}
        sides[1][i,] = set(items[n_left_only:])
    left, right = (
        spark.createDataFrame(
            [(*i, sorted(s)) for i, s in side.items()], [name, "items"]
        )
        for name, side in zip(("old", "new"), sides)
    )
    pairs_df = jaccard_similarity_join(left, right, Fraction(3, 5))
    assert_same_rows(
        pairs_df.select("old", "new", "shared", "total"), find_similar_pairs(*sides)
    )


@pytest.fixture(scope="module")
def inputs(spark, sample):
    names = ("match_reviews", "left_columns", "right_columns")
    return [read_table(spark, sample.path, name) for name in names]


@pytest.fixture(scope="module")
def learned(spark, inputs):
    store = Store(spark)
    return (
        store,
        train_match_model(*inputs, store).join(inputs[0], "review_id").collect(),
    )


def test_held_out_auc(learned, sample):
    store, rows = learned
    held_out = [
        row for row in rows if row.is_same is not None and row.review_id % 5 == 0
    ]
    assert len(rows) == len(sample.rows("match_reviews"))
    assert held_out == [row for row in rows if row.data_split == "test"]
    assert all(
        0 <= row.score <= 1 and row.predicted_same == (row.score >= 0.5) for row in rows
    )
    assert area_under_roc(held_out) >= 0.9
    metrics = store.table("match_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(held_out), abs=0.005)


def test_held_out_auc_for_renamed_pairs(learned, sample):
    reviews = sample.rows("match_reviews")
    renamed = {
        r["review_id"] for r in reviews if fold(r["left_name"]) != fold(r["right_name"])
    }
    held_out = [
        row
        for row in learned[1]
        if row.data_split == "test" and row.review_id in renamed
    ]
    assert area_under_roc(held_out) >= 0.8


def test_held_out_labels_do_not_affect_scores(learned, inputs, store):
    flipped = inputs[0].selectExpr(
        "* EXCEPT (is_same)", "is_same = (review_id % 5 > 0) AS is_same"
    )
    rescored = train_match_model(flipped.repartition(3), *inputs[1:], store).select(
        "review_id", "score"
    )
    assert dict(rescored.collect()) == {row.review_id: row.score for row in learned[1]}


def test_saved_model_scores_unlabelled_pairs(spark, learned, inputs):
    reopened = Store(spark, learned[0].folder)
    scored = score_pairs(inputs[0].drop("is_same"), *inputs[1:], reopened).collect()
    assert {r.review_id: r.score for r in scored} == {
        r.review_id: r.score for r in learned[1]
    }


@pytest.mark.parametrize("kept", ["is_same", "is_same IS NULL"])
def test_scores_pairs_with_single_class_or_no_labels(inputs, store, kept):
    scored = train_match_model(inputs[0].filter(kept), *inputs[1:], store)
    scores = {row.score for row in scored.collect()}
    assert len(scores) == 1 and 0.5 <= scores.pop() < 1
