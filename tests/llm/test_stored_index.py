"""A reloaded index returns the same results as the original and maintains recall as it grows."""

from dataclasses import replace

import numpy as np
import pytest

from templatelens.llm.neighbours import build_index
from templatelens.llm.space_partitions import NestedRouter, Router
from templatelens.llm.stored_index import StoredIndex
from templatelens.sources.store import Store
from tests.comparing import assert_same_rows
from tests.interruptions import stopped_after_writing
from tests.llm.test_neighbours import (
    INVALID_VECTORS,
    brute_force_knn,
    make_clustered_vectors,
    compute_recall,
    table,
)


def reopen_index(store):
    return StoredIndex(Store(store.spark, store.folder))


@pytest.mark.parametrize(("sample_size", "kind"), [(8192, Router), (256, NestedRouter)])
def test_reloaded_index_returns_same_neighbours(spark, store, sample_size, kind):
    vectors_df = table(spark, list(enumerate(make_clustered_vectors(1000).tolist())))
    index = build_index(vectors_df, k=3, sample_size=sample_size)
    StoredIndex(store).save(index)
    loaded_index = reopen_index(store).open()
    assert isinstance(loaded_index.router, kind)
    assert (loaded_index.k, loaded_index.probes, loaded_index.recall) == (
        3,
        index.probes,
        index.recall,
    )
    assert_same_rows(
        loaded_index.neighbours("vec_id < 50"),
        index.neighbours("vec_id < 50").collect(),
    )
    with pytest.raises(FileExistsError):
        reopen_index(store).save(index)


def test_distribution_shift_increases_probes_and_maintains_recall(spark, store):
    initial_rows = list(enumerate(make_clustered_vectors(1500).tolist()))
    new_rows = list(
        enumerate(np.random.default_rng(2).normal(size=(1500, 16)).tolist(), 1500)
    )
    index = build_index(table(spark, initial_rows), k=5)
    StoredIndex(store).save(index)
    reopen_index(store).add(table(spark, new_rows))
    updated_index = reopen_index(store).open()
    assert updated_index.sizes.sum() == 3000 and updated_index.probes > index.probes
    ground_truth = brute_force_knn(
        initial_rows + new_rows, lambda vec_id: vec_id % 100 == 0, 5
    )
    assert (
        compute_recall(
            updated_index.neighbours("vec_id % 100 = 0").collect(), ground_truth
        )
        >= 0.9
    )


def test_empty_index_accepts_edge_case_rows_and_batch_retry_is_idempotent(spark, store):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [0.5, -1.0] * 900)]
    with pytest.raises(FileNotFoundError):
        reopen_index(store).open()
    StoredIndex(store).save(build_index(table(spark, []), k=2))
    batch_df = table(spark, [*rows[:3], *enumerate(INVALID_VECTORS, 700)])
    with stopped_after_writing("added_vectors"):
        reopen_index(store).add(batch_df, batch_id=0)
    reopen_index(store).add(batch_df, batch_id=0)
    float32_df = spark.createDataFrame(rows[3:], "vec_id int, embedding array<float>")
    updated_index = reopen_index(store).add(float32_df, batch_id=1)
    neighbours_df = replace(updated_index, probes=len(updated_index.sizes)).neighbours()
    assert_same_rows(neighbours_df, brute_force_knn(rows, lambda _: True, 2))
