"""Exact cosine similarity search between two blocks of vectors, within a single task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rounding error in a matrix product varies by row, but stays far below this tolerance.
_ROUNDING_TOLERANCE = 1e-11
_CELLS_PER_STEP = 2**21


class Block(NamedTuple):
    """A matrix of row vectors with their norms, ids and row numbers."""

    matrix: np.ndarray
    norms: np.ndarray
    ids: np.ndarray
    row_nos: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> "Block":
        """Build a block from ``embedding``, ``vec_id`` and ``row_no``; see :func:`as_matrix`."""
        id_columns = (rows[column].to_numpy() for column in ("vec_id", "row_no"))
        return cls(*as_matrix(rows["embedding"], width), *id_columns)

    def take(self, indices: np.ndarray | slice) -> "Block":
        """Return a block of the vectors at ``indices``."""
        return Block(*(field[indices] for field in self))


# A scored query-neighbour pair. Each side is identified by its row number and id.
HIT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("query_no", "query_id", "row_no", "vec_id")]
    + [("score", float)]
)


def lengths(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the dimension of each vector."""
    return pc.list_value_length(vectors).to_numpy()


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-zero vectors truncated or zero-padded to ``width``, and their untruncated norms.

    Each is scaled by a power of two, which preserves cosines and prevents overflow when squaring.
    """
    sizes = lengths(vectors)
    starts = np.cumsum(sizes) - sizes
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, sizes))
    norms = np.sqrt(np.add.reduceat(values * values, starts))
    if (sizes == width).all():
        return values.reshape(-1, width), norms
    indices = np.arange(width)
    components = values.take(starts[:, None] + indices, mode="clip")
    return np.where(indices < sizes[:, None], components, 0), norms


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the L2-normalized vectors as float32."""
    matrix, norms = as_matrix(vectors, width)
    return (matrix / norms[:, None]).astype(np.float32)


def find_nearest_neighbours(queries: Block, rows: Block, k: int) -> np.ndarray:
    """Return each query's ``k`` nearest ``rows`` as :data:`HIT_DTYPE`, excluding its own row.

    A matrix product selects the candidates. These are then rescored pair by pair, so that
    identical vectors get identical scores regardless of their position in the matrix.
    """
    rows = rows.take(_prune_duplicate_vectors(rows, k))
    unit_vectors = (rows.matrix / rows.norms[:, None]).T
    hits = []
    batch_size = max(_CELLS_PER_STEP // len(rows.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        batch = queries.take(slice(start, start + batch_size))
        scores = batch.matrix / batch.norms[:, None] @ unit_vectors
        # Keep one extra candidate, since the query's own row may be among them.
        kth = max(len(rows.ids) - k - 1, 0)
        is_candidate = (
            scores
            >= np.partition(scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
        )
        pairs = np.argwhere(is_candidate & (batch.row_nos[:, None] != rows.row_nos))
        for chunk in np.array_split(
            pairs, len(pairs) * len(unit_vectors) // _CELLS_PER_STEP + 1
        ):
            hits.append(
                merge_top_k(
                    [_score_pairs(batch.take(chunk[:, 0]), rows.take(chunk[:, 1]))], k
                )
            )
    return merge_top_k(hits, k)


def merge_top_k(hits: Iterable[np.ndarray], k: int) -> np.ndarray:
    """Merge :data:`HIT_DTYPE` arrays into each query's top ``k`` by score, breaking ties by id."""
    hits = np.concatenate([np.empty(0, HIT_DTYPE), *hits])
    hits = hits[np.lexsort((hits["vec_id"], -hits["score"], hits["query_no"]))]
    return hits[positions_in_runs(hits["query_no"]) < k]


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _prune_duplicate_vectors(rows: Block, k: int) -> np.ndarray:
    """Return the indices of the ``k + 1`` lowest ids in each group of identical vectors.

    The remaining duplicates cannot be among any query's ``k`` nearest neighbours.
    """
    matrix = np.column_stack([rows.matrix, rows.norms])
    _, group_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((rows.ids, group_ids))
    return order[positions_in_runs(group_ids[order]) <= k]


def _score_pairs(queries: Block, rows: Block) -> np.ndarray:
    scores = (queries.matrix * rows.matrix).sum(axis=1) / (queries.norms * rows.norms)
    return np.rec.fromarrays(
        [queries.row_nos, queries.ids, rows.row_nos, rows.ids, scores], HIT_DTYPE
    )
