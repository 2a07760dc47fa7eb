"""Compute minimum edit scripts between ordered forests, one pair of forests per row.

Implements the Zhang-Shasha algorithm ("Simple fast algorithms for the editing distance between
trees and related problems", 1989), vectorized over each row of the dynamic programming tables. It
is exact for forests of any size and uses 16 bytes of memory per (left node, right node) pair.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ``(depth, label)`` of every node, in preorder.
Nodes = Sequence[tuple[int, object]]


def edit_script_column(left: Column, right: Column) -> Column:
    """Apply :func:`shortest_script` to two node arrays, returning ``(left_at, right_at)`` pairs."""

    @F.arrow_udf("array<struct<left_at: int, right_at: int>>")
    def align_forests(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        def to_nodes(forest: pa.Scalar) -> Nodes:
            return [(node["depth"], node["label"]) for node in forest.as_py()]

        scripts = map(
            shortest_script, map(to_nodes, left_batch), map(to_nodes, right_batch)
        )
        return pa.array(
            scripts, pa.list_(pa.struct({"left_at": "int32", "right_at": "int32"}))
        )

    return align_forests(left, right)


def shortest_script(left: Nodes, right: Nodes) -> list[tuple[int | None, int | None]]:
    """Return a minimum edit script from ``left`` to ``right``, breaking ties by fewest insertions.

    Each edit is a pair of node indices: ``(x, y)`` relabels a node, ``(x, None)`` deletes a node
    and promotes its children, and ``(None, y)`` inserts a node (the inverse of a deletion).
    """
    matched = [
        (len(left) - 1 - x, len(right) - 1 - y)
        for x, y in _Alignment(left, right).pairs()
    ]
    deleted = sorted(set(range(len(left))) - {x for x, _ in matched})
    inserted = sorted(set(range(len(right))) - {y for _, y in matched})
    relabeled = sorted((x, y) for x, y in matched if left[x][1] != right[y][1])
    return [*((x, None) for x in deleted), *relabeled, *((None, y) for y in inserted)]


class _Forest:
    """A mirrored forest in postorder, built by reversing the preorder node list."""

    def __init__(self, nodes: Nodes, codes: dict):
        self.labels = np.array(
            [codes.setdefault(label, len(codes)) for _, label in nodes[::-1]]
        )
        depths = [depth for depth, _ in nodes[::-1]]
        # Index of each node's leftmost leaf. Its subtree spans from there to the node itself.
        self.first = np.arange(len(nodes))
        for node, depth in enumerate(depths):
            while self.first[node] and depths[self.first[node] - 1] > depth:
                self.first[node] = self.first[self.first[node] - 1]
        self.descendants = np.arange(len(nodes)) - self.first

    def subtrees(self) -> list[range]:
        """Return the index range of each non-leaf keyroot's subtree, innermost first."""
        keyroots = {self.first[node]: node for node in np.flatnonzero(self.descendants)}
        return [
            range(start, keyroots[start] + 1)
            for start in sorted(keyroots, reverse=True)
        ]


class _Alignment:
    def __init__(self, left: Nodes, right: Nodes):
        codes = {}
        self.left = _Forest(left, codes)
        self.right = _Forest(right, codes)
        # Penalize insertions to break ties. The total penalty stays below the cost of one edit.
        self.edit = len(right) + 1
        self.insertion = self.edit + 1
        # Edit cost of each subtree pair with their roots matched. Already final for leaves.
        self.paired = self.edit * np.not_equal.outer(
            self.left.labels, self.right.labels
        )
        self.paired += self.edit * self.left.descendants[:, None]
        self.paired += self.insertion * self.right.descendants
        right_subtrees = self.right.subtrees()
        for rows in self.left.subtrees():
            for columns in right_subtrees:
                self._distances(rows, columns)

    def pairs(self) -> Iterator[tuple[int, int]]:
        """Backtrack through the cost tables and yield the node pairs of an optimal mapping."""
        stack = [(range(len(self.left.first)), range(len(self.right.first)))]
        while stack:
            rows, columns = stack.pop()
            x, y = len(rows), len(columns)
            costs = self._distances(rows, columns) if x and y else None
            while x and y:
                i, j = rows[x - 1], columns[y - 1]
                subforests = range(self.left.first[i], i), range(self.right.first[j], j)
                offsets = (
                    subforests[0].start - rows.start,
                    subforests[1].start - columns.start,
                )
                if costs[x, y] == costs[offsets] + self.paired[i, j]:
                    yield i, j
                    stack.append(subforests)
                    x, y = offsets
                elif costs[x, y] == costs[x - 1, y] + self.edit:
                    x -= 1
                else:
                    y -= 1

    def _distances(self, rows: range, columns: range) -> np.ndarray:
        """Return edit costs between all forest prefixes, updating ``paired`` on leftmost paths."""
        span = slice(columns.start, columns.stop)
        offsets = self.right.first[span] - columns.start
        leftmost_path = np.flatnonzero(offsets == 0)
        costs = np.empty((len(rows) + 1, len(columns) + 1), np.int64)
        costs[0] = insertion_costs = self.insertion * np.arange(len(columns) + 1)
        for x, node in enumerate(rows):
            subtree_costs = self.paired[node, span]
            start = self.left.first[node] - rows.start
            if start == 0:
                labels_differ = (
                    self.right.labels[span][leftmost_path] != self.left.labels[node]
                )
                subtree_costs[leftmost_path] = (
                    costs[x, leftmost_path] + self.edit * labels_differ
                )
            min_costs = costs[x] + self.edit
            min_costs[1:] = np.minimum(
                min_costs[1:], costs[start, offsets] + subtree_costs
            )
            costs[x + 1] = (
                np.minimum.accumulate(min_costs - insertion_costs) + insertion_costs
            )
        return costs
