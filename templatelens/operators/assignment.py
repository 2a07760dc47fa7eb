"""Maximum-weight bipartite matching over many small, independent groups."""

import math
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_max_weight_matching(
    offers: DataFrame, group_cols: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Return the rows of ``offers`` that form each group's maximum-weight matching.

    Each row is a candidate edge between the names in ``left_col`` and ``right_col``. Its weight is
    positive: the exact ratio of the integer columns ``numerator`` and ``denominator``. Ties are
    broken by giving each left name, in sort order, the first right name possible. All edges of a
    group are collected into one task.
    """

    @F.arrow_udf("array<int>")
    def match_edges(groups: pa.Array) -> pa.Array:
        edge_lists = (
            [tuple(edge.values()) for edge in group.as_py()] for group in groups
        )
        return pa.array(map(choose, edge_lists), pa.list_(pa.int32()))

    weighted_edges = F.transform(
        "offers",
        lambda e: F.struct(e[left_col], e[right_col], e.numerator, e.denominator),
    )
    return (
        offers.groupBy(*group_cols)
        .agg(F.collect_list(F.struct(*offers.columns)).alias("offers"))
        .withColumn("chosen", match_edges(weighted_edges))
        .selectExpr("inline(transform(chosen, number -> offers[number]))")
    )


def choose(offers: Sequence[tuple]) -> list[int]:
    """Return indices of the ``(left, right, numerator, denominator)`` edges in the best matching.

    Weights are scaled to integers, with one low-order digit per left name to break ties.
    """
    row_index, col_index = (
        {
            name: index
            for index, name in enumerate(sorted({edge[side] for edge in offers}))
        }
        for side in (0, 1)
    )
    base = len(col_index) + 1
    common_denominator = math.lcm(*(int(edge[3]) for edge in offers))
    costs = [[0] * max(len(row_index), len(col_index)) for _ in row_index]
    for left, right, numerator, denominator in offers:
        weight = (
            int(numerator)
            * (common_denominator // int(denominator))
            * base ** len(row_index)
        )
        tie_breaker = (len(col_index) - col_index[right]) * base ** (
            len(row_index) - 1 - row_index[left]
        )
        costs[row_index[left]][col_index[right]] = -weight - tie_breaker
    assigned_rows = _solve_min_cost_assignment(costs)
    return [
        i
        for i, edge in enumerate(offers)
        if assigned_rows[col_index[edge[1]]] == row_index[edge[0]]
    ]


def _solve_min_cost_assignment(costs: list[list[int]]) -> list[int | None]:
    """Return each column's assigned row, using the Hungarian method with shortest augmenting paths."""
    columns = range(len(costs[0]))
    assigned_rows = [None] * len(columns)
    potentials = [0] * len(columns)
    for row, row_costs in enumerate(costs):
        distance = [row_costs[column] + potentials[column] for column in columns]
        predecessors = [None] * len(columns)
        unvisited = set(columns)
        while (
            assigned_rows[current := min(unvisited, key=distance.__getitem__)]
            is not None
        ):
            unvisited.remove(current)
            assigned_row_costs = costs[assigned_rows[current]]
            base_distance = (
                distance[current] - assigned_row_costs[current] - potentials[current]
            )
            for column in unvisited:
                if (
                    new_distance := base_distance
                    + assigned_row_costs[column]
                    + potentials[column]
                ) < distance[column]:
                    distance[column], predecessors[column] = new_distance, current
        for column in set(columns) - unvisited:
            potentials[column] += distance[current] - distance[column]
        while (previous := predecessors[current]) is not None:
            assigned_rows[current], current = assigned_rows[previous], previous
        assigned_rows[current] = row
    return assigned_rows
