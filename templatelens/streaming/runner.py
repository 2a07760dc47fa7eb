"""Run streaming queries with exactly-once batch writes across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from templatelens.sources import files
from templatelens.sources.store import Store


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries whose tables and checkpoints share one store.

    Writes are idempotent: Spark replays an incomplete batch with the same id, and tables skip batch
    ids that are already committed. Without an ``interval``, a query processes all available data
    and then stops.
    """

    store: Store
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch and its id to ``write_batch``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint(name))
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def has_started(self, name: str) -> bool:
        """Return whether the store has a checkpoint for the named query."""
        return files.exists(self.store.spark, self._checkpoint(name))

    def _checkpoint(self, name: str) -> str:
        return f"{self.store.folder}/checkpoints/{name}"


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
