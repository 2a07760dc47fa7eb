"""Tests for two-level partitioning and recall on tables much larger than the training sample."""

import numpy as np
import pyarrow as pa

from templatelens.llm import neighbours
from templatelens.llm.neighbours import build_index
from templatelens.llm.space_partitions import NestedRouter, train_router

K = 5


def make_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(150, 12))
    points = centroids[rng.integers(len(centroids), size=n_rows)] + 0.25 * rng.normal(
        size=(n_rows, 12)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_large_table_is_subpartitioned_and_maintains_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_BYTES", 8 * 12 * 700)
    points = make_clustered_vectors(9000)
    points[::3] = points[0]
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    index = build_index(
        spark.createDataFrame(table), K, sample_size=512, trial_queries=200
    )
    assert index.sizes.sum() == len(points)
    assert np.count_nonzero(index.sizes) > 3 * index.router.outer.n_partitions
    assert index.probes < len(index.sizes) / 5

    actual = {
        (row.query_id, row.vec_id)
        for row in index.neighbours("vec_id % 50 = 0").collect()
    }
    expected = set()
    for query_id in range(0, len(points), 50):
        cosines = (points * points[query_id]).sum(axis=1)
        cosines[query_id] = -2
        expected.update(
            (query_id, int(vec_id))
            for vec_id in np.argsort(-cosines, kind="stable")[:K]
        )
    duplicate_pairs = {pair for pair in expected if pair[0] % 3 == 0}
    assert len(actual) == len(expected) and duplicate_pairs <= actual
    assert len((actual & expected) - duplicate_pairs) >= 0.9 * len(
        expected - duplicate_pairs
    )


def test_nested_router_ranks_assigned_partition_first_then_by_joint_probability():
    points = make_clustered_vectors(1200).astype(np.float32)
    outer = train_router(points, 4)
    inner = [
        train_router(points[outer.homes(points) == partition], partition + 1)
        for partition in range(4)
    ]
    router = NestedRouter(outer, inner)
    joint_probs = np.column_stack(
        [
            np.exp(outer.log_probabilities(points)[:, partition])
            * np.exp(inner_log_probs)
            for partition in range(4)
            for inner_log_probs in inner[partition].log_probabilities(points).T
        ]
    )
    assert np.allclose(joint_probs.sum(axis=1), 1, atol=1e-5)
    ranking = router.ranking(points)
    assert (ranking[:, 0] == router.homes(points)).all()
    assert (np.sort(ranking) == np.arange(10)).all()
    assert (
        np.diff(np.take_along_axis(joint_probs, ranking[:, 1:], axis=1)) <= 1e-6
    ).all()


def test_query_scans_each_tile_of_probed_partitions_once():
    rng = np.random.default_rng(1)
    sizes = rng.choice([0, 1, 3, 10, 37], 40)
    is_probed = (rng.random((30, 40)) < np.linspace(0, 1, 30)[:, None]) & (sizes > 0)
    partition_ids = np.repeat(np.arange(40), sizes)
    tiles = [
        sorted(set(partition_ids[start : start + 10]))
        for start in range(0, len(partition_ids), 10)
    ]
    expected = [
        [
            {
                "tile": tile_id,
                "probed": [partition for partition in tile if probe_mask[partition]],
            }
            for tile_id, tile in enumerate(tiles)
            if probe_mask[tile].any()
        ]
        for probe_mask in is_probed
    ]
    assert (
        neighbours._group_probes_by_tile(is_probed, sizes, 10).to_pylist() == expected
    )
