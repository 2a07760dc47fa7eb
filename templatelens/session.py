"""Spark session setup, the shared working folder, and helpers for staging and caching results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from templatelens.sources import files
from templatelens.sources.tables import escape_glob

Result = TypeVar("Result")

_CONCURRENT_JOBS = 8
# Paths staged in this thread's innermost ``staging`` block.
_staged_paths: ContextVar[list[str]] = ContextVar("staged")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a multi-megabyte document, so batches of thousands of rows are too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # An import runs dozens of different plans, which would cause evictions in a smaller cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streams have no watermark, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended :data:`SETTINGS`, which don't affect results."""
    builder = SparkSession.builder.appName("templatelens").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results that all executors can access.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. If neither is set, a local
    session falls back to a temporary folder and any other session raises ``RuntimeError``.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="templatelens-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique, unused path under :func:`get_shared_folder`."""
    return f"{get_shared_folder(spark)}/templatelens-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back.

    The result is computed once, survives executor loss, has no lineage, and gives Spark accurate
    size statistics for broadcast decisions. It is deleted at the end of the enclosing
    :func:`staging` block, if there is one.
    """
    path = new_staging_path(rows.sparkSession)
    _staged_paths.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that :func:`stage` created inside the ``with`` block.

    This covers the current thread and the actions it passes to :func:`run_concurrently`; other jobs
    are unaffected. Write or collect the result before exiting the block.
    """
    token = _staged_paths.set(paths := [])
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to improve cluster utilization."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]
