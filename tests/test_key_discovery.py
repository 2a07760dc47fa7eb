"""Test that the discovered minimal keys match an exhaustive search over all column subsets."""

import random

from templatelens.operators import unique_columns
from templatelens.operators.unique_columns import find_table_keys
from tests.comparing import JOBS, assert_same_rows
from tests.models import stored_rows


def collect_keys(df):
    return sorted(
        (tuple(key), *counts) for key, *counts in find_table_keys(df).collect()
    )


def test_all_table_keys_match_exhaustive_search(spark, data):
    left, right = (
        stored_rows.table_keys(s, data.rows(f"{s}_rows")) for s in ("left", "right")
    )
    expected = [*left, *right]
    assert_same_rows(JOBS["discover_table_keys"](spark, data.path), expected)


def test_treats_nulls_as_values_and_deduplicates_rows(spark):
    rows = [(1, "a", None, 0), (2, None, "a", 0), (3, "a", "a", 0), (3, "a", "a", 0)]
    df = spark.createDataFrame(rows, "id int, `x.y` string, cells string, fixed int")
    assert collect_keys(df) == [(("cells", "x.y"), 4, 3), (("id",), 4, 3)]


def test_colliding_hashes_cost_passes_but_change_no_key(spark, monkeypatch):
    def hash_with_initial_collisions(seed, cells):
        return (
            f"pmod(xxhash64({seed}, {cells}), {[2, 50][seed] if seed < 2 else 2**62})"
        )

    monkeypatch.setattr(unique_columns, "_hash", hash_with_initial_collisions)
    rng = random.Random(2)
    rows = [{name: rng.randrange(6) for name in "abcdefg"} for _ in range(25)]
    keys, n_distinct = stored_rows.minimal_keys(rows, "abcdefg")
    assert len(keys) > 5
    assert collect_keys(spark.createDataFrame(rows)) == [
        (k, 25, n_distinct) for k in sorted(keys)
    ]


def test_small_tables_skip_distributed_candidate_validation(spark, monkeypatch):
    monkeypatch.delattr(unique_columns, "_refutations")
    df = spark.range(6).selectExpr("id", "id % 2 AS half", "id % 3 AS third")
    assert collect_keys(df) == [(("half", "third"), 6, 6), (("id",), 6, 6)]


def test_finds_keys_for_large_and_small_tables_in_one_call(spark, monkeypatch):
    monkeypatch.setattr(unique_columns, "SMALL_TABLE_BYTES", 1000)
    values = {
        "large": [(n % 4, n % 5) for n in range(30)],
        "small": [(1, 1), (2, 1), (2, 1)],
    }
    rows_df = spark.createDataFrame(
        [
            (name, [("b", str(b)), ("a", str(a))])
            for name in values
            for a, b in values[name]
        ],
        "table string, cells array<struct<name: string, value: string>>",
    )
    tables_df = rows_df.selectExpr(
        "table", "array('a', 'b', 'void') AS columns"
    ).distinct()
    actual = unique_columns.find_minimal_keys(rows_df, tables_df).collect()
    assert sorted(map(tuple, actual)) == [
        ("large", ["a", "b"], 30, 20),
        ("small", ["a"], 3, 2),
    ]


def test_hash_collisions_do_not_affect_large_table_keys(spark, monkeypatch):
    monkeypatch.setattr(unique_columns, "SMALL_TABLE_BYTES", 0)
    test_colliding_hashes_cost_passes_but_change_no_key(spark, monkeypatch)
