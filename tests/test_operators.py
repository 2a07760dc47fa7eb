"""Generic operators on inputs that break naive implementations: hubs, long chains and data skew."""

import random
from datetime import datetime
from itertools import pairwise

import pytest

from templatelens.operators import graphs, joins, pivot, row_graphs, sequences
from templatelens.operators.diff import diff_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.models.factories import compute_hop_distances
from tests.models.values import group_by

EDGE_SCHEMA = "source bigint, target bigint"


def test_connected_components_of_chain_star_and_sparse_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(600)),
        *((1000, spoke) for spoke in range(1001, 1500)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)),
    ]
    adjacency = group_by(
        [*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0]
    )
    expected = {
        frozenset(compute_hop_distances([n], lambda m: [e[1] for e in adjacency[m]]))
        for n in adjacency
    }
    labelled = graphs.connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    ).collect()
    components = group_by(labelled, lambda row: row.component).values()
    assert len(labelled) == len(adjacency)
    assert {frozenset(row.node for row in rows) for rows in components} == expected


def test_empty_graph_has_no_components(spark):
    assert graphs.connected_components(spark.createDataFrame([], EDGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_finds_nearest_origin_and_breaks_ties_by_lowest_id(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    edges = [
        (1, 3),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 3),
        (2, 5),
        (5, 6),
        (6, 7),
        (7, 1),
        (8, 1),
    ]
    origins = spark.createDataFrame([(1,), (2,), (9,)], "node bigint")
    assert_same_rows(
        graphs.find_nearest_origins(spark.createDataFrame(edges, EDGE_SCHEMA), origins),
        [
            (1, 0, 1),
            (2, 0, 2),
            (9, 0, 9),
            (3, 1, 1),
            (5, 1, 2),
            (4, 2, 1),
            (6, 2, 2),
            (7, 3, 2),
        ],
    )


def test_row_graphs_traverse_long_chain(spark):
    node = "named_struct('key', string(i), 'links', array(string(i - 1), 'absent'), 'label', i)"
    chain = spark.range(2).selectExpr(
        "id AS graph_id",
        f"transform(sequence(0, 1499), i -> {node}) AS nodes",
        "transform(nodes, n -> named_struct('starts', array(n.key), 'label', n.label)) AS searches",
    )
    totals = row_graphs.find_reachable_nodes(chain).selectExpr(
        "count(*)", "count_if(hops = search - node)"
    )
    assert collect_rows(totals) == [(1500 * 1501,) * 2]
    assert row_graphs.assign_layers(chain).filter("layer = node").count() == 3000


@pytest.mark.parametrize("block_size", [1, 7, 4096])
def test_blockwise_sequence_matches_single_window(spark, monkeypatch, block_size):
    monkeypatch.setattr(sequences, "BLOCK_SIZE", block_size)
    df = spark.range(-60, 200, 3).selectExpr(
        "least(pmod(hash(id), 6), 2) AS g", "id", "-id AS x"
    )
    window = "OVER (PARTITION BY g ORDER BY id)"
    expected = df.selectExpr(
        "*",
        f"lag(struct(id, x)) {window}",
        f"lead(struct(id, x)) {window}",
        f"count_if(id % 2 = 0) {window}",
        "count_if(id % 2 = 0) OVER (PARTITION BY g)",
    )
    actual = sequences.with_sequence_neighbours(df, ["g"], "id", ["x"], "id % 2 = 0")
    assert_same_rows(actual, expected.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_salted_and_broadcast_lookups_match_plain_join(spark, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    facts_df = spark.range(300).selectExpr(
        "nullif(IF(id % 3 = 0, 1, id % 10), 9) AS key", "id"
    )
    lookup_df = spark.range(8).selectExpr("id % 6 AS key", "id AS detail")
    joined_df = joins.Lookup(lookup_df, ["key"]).join(facts_df, how, spread_by="id")
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())


def test_diff_of_two_tables(spark):
    noon = datetime(2024, 1, 1, 12)
    left = spark.createDataFrame(
        [
            ("a", "x", noon, 1),
            (None, "y", None, 1),
            ("gone", "z", None, 1),
            ("void", None, None, 1),
        ],
        "name string, `policy.retry` string, at timestamp_ntz, only_left int",
    )
    right = spark.createDataFrame(
        [("A ", "X  ", None), (None, "", None), ("new", None, noon)],
        "name string, `policy.retry` string, at timestamp_ntz",
    )
    expected = [
        ("a", "COL_DIFF", "at", "2024-01-01 12:00:00.000", None),
        (None, "COL_DIFF", "policy.retry", "y", ""),
        ("gone", "R_MISS", "policy.retry", "z", None),
        ("new", "L_MISS", "at", None, "2024-01-01 12:00:00.000"),
    ]

    def compute_diff(left_df, right_df):
        return diff_tables(left_df, right_df, ["name"]).selectExpr(
            "row_key[0]", "* EXCEPT (row_key)"
        )

    inverse = {"L_MISS": "R_MISS", "R_MISS": "L_MISS", "COL_DIFF": "COL_DIFF"}
    swapped = [
        (key, inverse[kind], column, new, old)
        for key, kind, column, old, new in expected
    ]
    assert_same_rows(compute_diff(left, right), expected)
    assert_same_rows(compute_diff(right, left), swapped)
    assert compute_diff(left, left).isEmpty()
    assert compute_diff(left.select("name"), right).isEmpty()
    with pytest.raises(ValueError, match="key"):
        diff_tables(left, right, [])


def test_pivot_unpivot_round_trip(spark):
    cells = [(1, "a.b", "x"), (1, "id", "y"), (2, "it's `odd` ${x}", "z"), (2, "", "w")]
    duplicate_cells = [(1, "a.b", "X"), (1, "a.b", None)]
    df = spark.createDataFrame(cells + duplicate_cells, ["id", "name", "value"])
    columns = pivot.discover_columns(df, "name")
    wide_df = pivot.pivot_cells(
        pivot.collect_cell_map(df, ["id"], "name", "value"), columns
    )
    assert wide_df.columns == ["_id", *sorted(cell[1] for cell in cells)]
    unpivoted = [
        (row[0], *cell) for row in wide_df.collect() for cell in zip(columns, row[1:])
    ]
    non_empty_cells = {cell for cell in unpivoted if cell[2]}
    assert non_empty_cells == set(cells)


def test_pivot_supports_more_than_ten_thousand_columns(spark):
    df = spark.range(10_001).selectExpr(
        "0 AS row", "string(id) AS name", "string(-id) AS value"
    )
    columns = pivot.discover_columns(df, "name")
    wide_df = pivot.pivot_cells(
        pivot.collect_cell_map(df, ["row"], "name", "value"), columns
    )
    assert len(wide_df.columns) == 10_002
    assert collect_rows(wide_df.select("`0`", "`9999`")) == [("0", "-9999")]


def test_diff_matches_exact_keys_first_then_cross_joins_remaining_variants(spark):
    left = spark.createDataFrame(
        [("p", "1"), ("P", "2"), ("p ", "3")], ["name", "value"]
    )
    right = spark.createDataFrame([("p", "1"), ("P  ", "4")], ["name", "value"])
    assert diff_tables(left, left, ["name"]).isEmpty()
    assert_same_rows(
        diff_tables(left, right, ["name"]).drop("row_key", "column_name"),
        [("COL_DIFF", "2", "4"), ("COL_DIFF", "3", "4")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_size_limit_is_not_auto_broadcast(spark, monkeypatch, capsys, how):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    facts_df = spark.range(1000).selectExpr("id % 20 AS key", "id")
    lookup = joins.Lookup(spark.range(10).toDF("key"), ["key"])
    joined_df = lookup.join(facts_df, how, spread_by="id")
    assert len(joined_df.collect()) == (1000 if how == "left" else 500)
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
