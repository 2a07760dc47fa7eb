"""Tests for learned partition balance and selectivity, and for k-NN search against brute force."""

import math
from dataclasses import replace

import numpy as np
import pytest

from templatelens.llm import jobs, neighbours, space_partitions
from templatelens.llm.neighbours import build_index
from tests.comparing import assert_same_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
]


def table(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("row_no", "tile", "score"))
    )


def make_clustered_vectors(n_rows, n_clusters=40, width=16, noise=0.3):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_clusters, width))
    return centroids[rng.integers(n_clusters, size=n_rows)] + noise * rng.normal(
        size=(n_rows, width)
    )


def cosine_similarity(left, right):
    left, right = (
        [x / math.hypot(*vector) for x in vector] for vector in (left, right)
    )
    return math.fsum(x * y for x, y in zip(left, right))


def brute_force_knn(rows, is_query, k):
    results = []
    for i, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = rows[:i] + rows[i + 1 :]
            ranked = sorted(
                (-cosine_similarity(query, vector), vec_id)
                for vec_id, vector in candidates
            )
            results += [
                (query_id, rank, hit[1], -hit[0])
                for rank, hit in enumerate(ranked[:k], 1)
            ]
    return results


def compute_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def test_refinement_keeps_partitions_balanced_and_reduces_edge_cut():
    points = make_clustered_vectors(2000, noise=1.0).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = space_partitions.build_knn_graph(points, 10)
    assert set(graph[1999]) == set(np.argsort(-points @ points[1999])[1:11])
    initial = space_partitions.init_balanced_partitions(points, 25)
    refined = space_partitions.refine_partitions(graph, initial, 25)
    assert np.bincount(refined).max() <= math.ceil(
        space_partitions.MAX_IMBALANCE * 2000 / 25
    )
    assert space_partitions.count_cut_edges(
        graph, refined
    ) < space_partitions.count_cut_edges(graph, initial)


def test_clustered_vectors_need_few_probes_with_small_training_sample(spark):
    rows = list(enumerate(make_clustered_vectors(4000).tolist()))
    index = build_index(table(spark, rows), k=5, sample_size=1000)
    assert index.sizes.sum() == 4000 and index.probes <= len(index.sizes) // 5
    expected = brute_force_knn(rows, lambda vec_id: vec_id % 100 == 0, 5)
    assert (
        compute_recall(index.neighbours("vec_id % 100 = 0").collect(), expected) >= 0.9
    )


def test_probing_all_partitions_is_exact_with_ties_skew_and_small_tiles(
    spark, monkeypatch
):
    vectors = make_clustered_vectors(200, width=4).tolist()
    rows = [
        *enumerate(vectors),
        *((500 - n, vectors[7]) for n in range(100)),
        (3, vectors[3]),
    ]
    rows += [
        (600, [1e200, 2e200, 0.0, 1e199]),
        (601, [1e-200, 3e-200]),
        (602, [0.5, -1.0] * 900),
    ]
    invalid_rows = [*enumerate(INVALID_VECTORS, 700), (None, vectors[0])]
    index = build_index(table(spark, rows + invalid_rows), k=4)
    monkeypatch.setattr(neighbours, "TILE_BYTES", 8 * 4 * 40)
    result_df = replace(index, probes=len(index.sizes)).neighbours()
    assert_same_rows(result_df, brute_force_knn(rows, lambda _: True, 4))


def test_returns_k_neighbours_with_small_partitions(spark):
    index = build_index(
        table(spark, list(enumerate(make_clustered_vectors(300).tolist()))), k=80
    )
    assert replace(index, probes=1).neighbours("vec_id < 3").count() == 240


def test_external_query_can_match_row_with_same_id(spark):
    index = build_index(table(spark, [(1, [1.0, 0.0]), (2, [0.0, 2.0])]))
    result_df = index.search(table(spark, [(1, [3.0, 4.0]), (5, None)]))
    assert_same_rows(result_df, [(1, 1, 2, 0.8), (1, 2, 1, 0.6)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], list(enumerate(INVALID_VECTORS))])
def test_returns_no_rows_without_candidates(spark, rows):
    assert build_index(table(spark, rows)).neighbours().collect() == []


def test_job_meets_recall_target_with_exact_scores(spark, sample):
    vectors = {row["vec_id"]: row["embedding"] for row in sample.rows("embeddings")}
    actual = jobs.nearest_neighbours(spark, sample.path).collect()
    expected = brute_force_knn(
        list(vectors.items()), lambda vec_id: vec_id % 50 == 0, 5
    )
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine_similarity(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
