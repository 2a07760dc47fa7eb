"""List, read and write very many small files in tasks, on a file system that all nodes mount.

Spark's own readers keep every path on the driver and start a task for each folder and for every few
files. Its writers commit folder by folder on the driver, and without Hadoop's native library they
start a process for each file to set its permissions. Here paths are rows like any others.
"""

import math
import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from templatelens.session import stage
from templatelens.sources import files

# Send this module along with its tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, modificationTime timestamp, length long"
BYTES_PER_TASK = 64 * 1024**2

_BYTES_PER_BATCH = 4 * 1024**2
_ENTRIES_PER_BATCH = 4096
_ENTRY_SCHEMA = "path string, is_folder boolean, millis long, length long"


def resolve_mounted_path(spark: SparkSession, folder: str) -> str | None:
    """The absolute path of a mounted folder; None for any other store, and for no folder."""
    path = _local_path(spark, folder)
    return path if path and os.path.isdir(path) else None


def can_create(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` is a free place on a mounted file system."""
    path = _local_path(spark, folder)
    return path is not None and not os.path.lexists(path)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """The files below a :func:`path_of`, as :data:`LISTED`, without those that Spark calls hidden.

    Each level of folders is spread over the tasks anew, so a crowded branch burdens no single one.
    """
    folders = spark.sql("SELECT :root AS path", {"root": root})
    levels = []
    while not folders.isEmpty():
        levels.append(
            stage(folders.mapInArrow(_list_folders_in_batches, _ENTRY_SCHEMA))
        )
        below = levels[-1].filter("is_folder").select("path")
        folders = below.repartition(spark.sparkContext.defaultParallelism, "path")
    found = reduce(DataFrame.union, levels).filter("NOT is_folder")
    return found.selectExpr(
        "path", "timestamp_millis(millis) AS modificationTime", "length"
    )


def with_contents(listed: DataFrame) -> DataFrame:
    """Rows of :func:`list_files` with their ``content``, in as many tasks as their bytes need."""
    (size,) = listed.selectExpr("coalesce(sum(length), 0)").first()
    slots = listed.sparkSession.sparkContext.defaultParallelism
    waves = max(math.ceil(size / BYTES_PER_TASK / slots), 1)
    return listed.repartition(waves * slots, "path").mapInArrow(
        _read, f"{LISTING_SCHEMA}, content binary"
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write each ``value`` as a line of the file at its ``path`` below a new folder.

    The lines of a file must follow each other within one partition. The folder appears only when
    all its files are complete.
    """
    target = Path(_local_path(lines.sparkSession, folder))
    draft = target.with_name(f".draft-{uuid.uuid4().hex}")
    draft.mkdir(parents=True)
    ended = lines.selectExpr("path", r"binary(concat(value, '\n')) AS line")
    written = ended.mapInArrow(partial(_write, str(draft)), "path string")
    written.write.format("noop").mode("append").save()
    (draft / "_SUCCESS").touch()
    draft.rename(target)


def _local_path(spark: SparkSession, path: str) -> str | None:
    system, location = files.get_fs_and_path(spark, path)
    uri = system.makeQualified(location).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _is_hidden(name: str) -> bool:
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _scan_folder(folder: str) -> Iterator[tuple]:
    with os.scandir(folder) as entries:
        for entry in entries:
            if _is_hidden(entry.name):
                continue
            if entry.is_dir():
                yield entry.path, True, 0, 0
            elif entry.is_file():
                try:
                    status = entry.stat()
                except FileNotFoundError:
                    # A delivery has just been given its final name.
                    continue
                yield entry.path, False, status.st_mtime_ns // 1_000_000, status.st_size


def _list_folders_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    entries = (entry for folder in folders for entry in _scan_folder(folder))
    for some in batched(entries, _ENTRIES_PER_BATCH):
        columns = [pa.array(column) for column in zip(*some)]
        yield pa.record_batch(columns, names=["path", "is_folder", "millis", "length"])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, size = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(Path(path).read_bytes())
            size += len(contents[-1])
            if size >= _BYTES_PER_BATCH or end == len(batch):
                known = batch[end - len(contents) : end].columns
                names = [*batch.schema.names, "content"]
                yield pa.record_batch(
                    [*known, pa.array(contents, pa.binary())], names=names
                )
                contents, size = [], 0


def _write(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrays = (
        [column.to_numpy(zero_copy_only=False) for column in b.columns] for b in batches
    )
    rows = (row for columns in arrays for row in zip(*columns))
    for path, lines in groupby(rows, itemgetter(0)):
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        # Two attempts at a task may run at once, so each writes under a hidden name of its own.
        draft = target.with_name(f".draft-{uuid.uuid4().hex}")
        with draft.open("wb") as file:
            file.writelines(map(itemgetter(1), lines))
        draft.replace(target)
    yield from ()
