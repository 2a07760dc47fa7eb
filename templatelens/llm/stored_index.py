"""Persist a nearest-neighbour index so that later sessions can search it and append to it.

The routers are trained once. New vectors are partitioned by the existing routers and appended, so
no rows are rewritten. They may fall outside the training distribution, so the probe count is
recalibrated over all rows. If it grows substantially, train a new index in another folder.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from templatelens.llm.neighbours import (
    RECALL,
    TRIAL_QUERIES,
    VectorIndex,
    calibrate,
    partition_sizes,
    partition_vectors,
)
from templatelens.llm.space_partitions import NestedRouter, Router
from templatelens.sources.store import Store


class StoredIndex:
    """The tables that persist a :class:`~templatelens.llm.neighbours.VectorIndex`.

    The routers are written last as a commit marker, so a partially saved index counts as absent.
    """

    def __init__(self, store: Store):
        self._store = store
        self._first, self._added, self._probing, self._routers = map(
            store.table, ("first_vectors", "added_vectors", "probing", "routers")
        )

    def save(self, index: VectorIndex) -> None:
        """Save an index, which may be empty. Raise ``FileExistsError`` if one already exists."""
        if self._routers.exists():
            raise FileExistsError(f"{self._store.folder} already holds an index")
        self._first.replace(index.rows)
        self._record_probing(index)
        self._routers.replace(
            self._store.spark.createDataFrame(_router_to_table(index.router))
        )

    def open(self) -> VectorIndex:
        """Load the full index. Only routers and metadata are collected to the driver."""
        router, rows = self._router(), self._rows()
        k, probes, recall = self._probing.read().first()
        return VectorIndex(
            rows, router, partition_sizes(rows, router), k, probes, recall
        )

    def add(
        self,
        vectors: DataFrame,
        batch_id: int | None = None,
        recall: float = RECALL,
        trial_queries: int = TRIAL_QUERIES,
    ) -> VectorIndex:
        """Index additional rows as ``build_index`` would, and return the updated index.

        Invalid rows are dropped; duplicate rows and ids are kept. With an increasing ``batch_id``,
        retrying a failed call is idempotent.
        """
        router = self._router()
        (first_row_no,) = (
            self._rows().selectExpr("coalesce(max(row_no) + 1, 0)").first()
        )
        # All files in a table must share a schema, and double can hold any component type.
        widened = vectors.selectExpr(
            "vec_id", "CAST(embedding AS array<double>) AS embedding"
        )
        self._added.append(partition_vectors(widened, router, first_row_no), batch_id)
        k = self._probing.read().first().k
        index = calibrate(self._rows(), router, k, recall, trial_queries)
        self._record_probing(index)
        return index

    def _rows(self) -> DataFrame:
        initial = self._first.read()
        return (
            initial.unionByName(self._added.read()) if self._added.exists() else initial
        )

    def _router(self) -> Router | NestedRouter:
        table = self._routers.read().toArrow().sort_by("router_no")
        matrices = (
            values.values.to_numpy().reshape(width + 1, -1)
            for width, values in zip(table["width"].to_pylist(), table["matrix"])
        )
        outer, *inner = (Router(matrix[:-1], matrix[-1]) for matrix in matrices)
        return NestedRouter(outer, inner) if inner else outer

    def _record_probing(self, index: VectorIndex) -> None:
        settings = pa.table(
            {"k": [index.k], "probes": [index.probes], "recall": [index.recall]}
        )
        self._probing.replace(self._store.spark.createDataFrame(settings))


def _router_to_table(router: Router | NestedRouter) -> pa.Table:
    """Serialize one row per classifier, outer first, with biases stacked below the weights."""
    routers = (
        [router.outer, *router.inner] if isinstance(router, NestedRouter) else [router]
    )
    columns = {
        "router_no": np.arange(len(routers)),
        "width": [classifier.width for classifier in routers],
        "matrix": [np.vstack(classifier).ravel() for classifier in routers],
    }
    return pa.table(columns)
