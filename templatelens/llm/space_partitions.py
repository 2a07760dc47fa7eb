"""Learn a partitioning of the unit sphere from a sample of vectors.

This follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (2020). The sample's k-NN graph is split into balanced partitions with few cut edges, and a
small classifier extends those partitions to all other vectors. It is trained on the partitions of
each point's neighbours, so its probabilities indicate where a query's neighbours are likely to be.
Each partition can be split again in the same way, in which case the probabilities are multiplied.
"""

import math
from typing import NamedTuple

import numpy as np

from templatelens.llm.vectors import positions_in_runs

GRAPH_DEGREE = 10
# Maximum size of a graph partition, as a multiple of the mean partition size.
MAX_IMBALANCE = 1.1

_SEEDING_STEPS = 8
_REFINING_STEPS = 6
_TRAINING_STEPS = 40
_LEARNING_RATE = 0.1
_START_SHARPNESS = 10
_ROWS_PER_BATCH = 512


class Router(NamedTuple):
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def width(self) -> int:
        """The input vector dimension."""
        return len(self.weights)

    @property
    def n_partitions(self) -> int:
        """The number of partitions."""
        return len(self.biases)

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Return the unnormalized log probability of each partition for each point."""
        return points @ self.weights + self.biases

    def log_probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the log-softmax of :meth:`logits`."""
        logits = self.logits(points)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the partition assigned to each point."""
        return self.logits(points).argmax(axis=1)

    def ranking(self, points: np.ndarray) -> np.ndarray:
        """Rank all partitions for each point by descending probability."""
        return np.argsort(-self.logits(points), axis=1, kind="stable")


class NestedRouter(NamedTuple):
    """A :class:`Router` with an inner router per partition. Leaf partition ids are consecutive."""

    outer: Router
    inner: list[Router]

    @property
    def width(self) -> int:
        """The input vector dimension."""
        return self.outer.width

    @property
    def n_partitions(self) -> int:
        """The total number of partitions across the inner routers."""
        return sum(router.n_partitions for router in self.inner)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's assigned partition, evaluating only one inner router per point."""
        outer_ids = self.outer.homes(points)
        assignments = np.cumsum([0, *(router.n_partitions for router in self.inner)])[
            outer_ids
        ]
        for outer_id in np.unique(outer_ids):
            assignments[outer_ids == outer_id] += self.inner[outer_id].homes(
                points[outer_ids == outer_id]
            )
        return assignments

    def ranking(self, points: np.ndarray) -> np.ndarray:
        """Rank all partitions for each point.

        The assigned partition comes first because it holds the point's duplicates. The rest follow
        by descending probability.
        """
        branches = zip(self.outer.log_probabilities(points).T, self.inner)
        joint_log_probs = np.hstack(
            [
                outer_log_probs[:, None] + inner.log_probabilities(points)
                for outer_log_probs, inner in branches
            ]
        )
        joint_log_probs[np.arange(len(points)), self.homes(points)] = np.inf
        return np.argsort(-joint_log_probs, axis=1, kind="stable")


def train_router(points: np.ndarray, n_partitions: int) -> Router:
    """Partition the k-NN graph of unit vectors, and train a classifier on the result.

    Vectors are deduplicated first, so a very common vector does not use up the partitions.
    """
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    n_partitions = min(n_partitions, len(points))
    if n_partitions < 2:
        return Router(
            np.zeros((points.shape[1], 1), np.float32), np.zeros(1, np.float32)
        )
    graph = build_knn_graph(points, min(GRAPH_DEGREE, len(points) - 1))
    assignments = refine_partitions(
        graph, init_balanced_partitions(points, n_partitions), n_partitions
    )
    return _train_router(points, graph, assignments, n_partitions)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, excluding itself."""
    neighbours = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        similarities = points[start : start + _ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        neighbours.append(
            np.argpartition(similarities, -degree, axis=1)[:, -degree:].copy()
        )
    return np.concatenate(neighbours)


def init_balanced_partitions(points: np.ndarray, n_partitions: int) -> np.ndarray:
    """Compute balanced initial partitions with capacity-constrained spherical k-means."""
    centroids = points[:n_partitions]
    for _ in range(_SEEDING_STEPS):
        assignments = _assign_with_capacity(points @ centroids.T)
        centroids = _compute_centroids(points, assignments, n_partitions)
    return assignments


def refine_partitions(
    graph: np.ndarray, assignments: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Reduce the edge cut by label propagation, keeping every partition within its capacity.

    Only half of the nodes may move per step, which stops neighbours from swapping indefinitely.
    """
    nodes = np.arange(len(graph))
    endpoints = np.repeat(nodes, graph.shape[1]), graph.ravel()
    sources = np.concatenate(endpoints)
    targets = np.concatenate(endpoints[::-1])
    for step in range(_REFINING_STEPS):
        affinity = _count_votes(
            sources, assignments[targets], (len(graph), n_partitions)
        )
        affinity[nodes, assignments] += np.where(
            nodes % 2 == step % 2, 0.5, len(sources)
        )
        proposed = _assign_with_capacity(affinity)
        if count_cut_edges(graph, proposed) < count_cut_edges(graph, assignments):
            assignments = proposed
    return assignments


def count_cut_edges(graph: np.ndarray, assignments: np.ndarray) -> int:
    """Count the edges whose endpoints are in different partitions."""
    return int((assignments[graph] != assignments[:, None]).sum())


def _assign_with_capacity(affinity: np.ndarray) -> np.ndarray:
    """Greedily assign each node to its highest-affinity partition with remaining capacity.

    An oversubscribed partition accepts the nodes with the highest affinity, and the rest retry.
    """
    n_nodes, n_partitions = affinity.shape
    capacity = np.full(n_partitions, math.ceil(MAX_IMBALANCE * n_nodes / n_partitions))
    assignments = np.empty(n_nodes, np.int64)
    unassigned = np.arange(n_nodes)
    while len(unassigned):
        preferred = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        is_accepted = positions_in_runs(preferred) < capacity[preferred]
        assignments[unassigned[is_accepted]] = preferred[is_accepted]
        capacity -= np.bincount(preferred[is_accepted], minlength=n_partitions)
        unassigned = unassigned[~is_accepted]
    return assignments


def _compute_centroids(
    points: np.ndarray, assignments: np.ndarray, n_partitions: int
) -> np.ndarray:
    sums = np.stack(
        [
            np.bincount(assignments, coordinates, n_partitions)
            for coordinates in points.T
        ],
        axis=1,
    )
    return (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)).astype(
        np.float32
    )


def _count_votes(
    nodes: np.ndarray, partition_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    votes = np.zeros(shape, np.float32)
    np.add.at(votes, (nodes, partition_ids), 1)
    return votes


def _train_router(
    points: np.ndarray, graph: np.ndarray, assignments: np.ndarray, n_partitions: int
) -> Router:
    """Minimize cross-entropy against the partitions of each point and its neighbours with Adam."""
    labels = np.column_stack([assignments, assignments[graph]])
    nodes = np.repeat(np.arange(len(points)), labels.shape[1])
    soft_labels = (
        _count_votes(nodes, labels.ravel(), (len(points), n_partitions))
        / labels.shape[1]
    )
    inputs = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
    weights = np.pad(
        _START_SHARPNESS * _compute_centroids(points, assignments, n_partitions).T,
        ((0, 1), (0, 0)),
    )
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
        weights = weights - _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return Router(weights[:-1], weights[-1])
