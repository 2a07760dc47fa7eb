"""Storage for job output: a folder of versioned Parquet tables that are never modified in place.

Each write goes to a new numbered subfolder of its table and is committed only once Spark writes the
``_SUCCESS`` marker. A failed job therefore leaves the previous contents intact, a table can be
rebuilt from itself, and no files are ever deleted. Subfolders older than a table's latest ``full``
write are no longer read and can be expired. Each table supports a single writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from templatelens.functions.sql import identifier, alias_expressions
from templatelens.operators.keys import repeated_keys
from templatelens.session import new_staging_path
from templatelens.sources import files
from templatelens.sources.tables import escape_glob

_log = logging.getLogger(__name__)

_WRITE_NAME_PATTERN = re.compile(r"(\d{10})-(delta|full)-\w+")
_UPSERTS_PER_COMPACTION = 16


class _Write(NamedTuple):
    number: int
    path: str


class Table:
    """A stored table, made up of its latest ``full`` write and any subsequent ``delta`` writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.next_batch_id() > 0

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._read(list(self._live_writes()))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._write(df, self.next_batch_id(), "full", partition_by)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame | None:
        """Append ``df`` and return the newly stored rows.

        Streams pass ``batch_id`` for idempotency: a replayed batch is skipped and returns None.
        """
        version = self._number_for(df, batch_id)
        return (
            None if version is None else self._write(df, version, "delta", partition_by)
        )

    def rebuild(self, df: DataFrame, batch_id: int) -> None:
        """Replace all earlier batches with ``df``, skipping replays as :meth:`append` does."""
        if (version := self._number_for(df, batch_id)) is not None:
            self._write(df, version, "full")

    def next_batch_id(self) -> int:
        """Return the lowest ``batch_id`` that would not be skipped as a replay."""
        return next((latest.number + 1 for latest in self._live_writes()), 0)

    def _number_for(self, df: DataFrame, batch_id: int | None) -> int | None:
        """Return the version number for writing ``df``, or None if the batch is already stored."""
        if batch_id is None:
            return self.next_batch_id()
        if batch_id >= self.next_batch_id():
            return batch_id
        # Streaming state only advances when the batch is evaluated, so write it to the noop sink.
        df.write.format("noop").mode("append").save()
        return None

    def _write(
        self,
        df: DataFrame,
        version: int,
        write_type: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        path = f"{self.path}/{version:010d}-{write_type}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, partitionBy=list(partition_by) or None)
        self._schema = df.schema
        stored_df = self._read([_Write(version, path)])
        if partition_by and not stored_df.inputFiles():
            # An empty partitioned write has no data files. Write unpartitioned to keep the schema.
            return self._write(
                stored_df.select(*df.columns),
                version + (write_type == "full"),
                write_type,
            )
        return stored_df.select(*df.columns) if partition_by else stored_df

    def _read(self, writes: list[_Write]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        # Each write has its own partition folders, which partition discovery treats as a conflict.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*(escape_glob(write.path) for write in writes))

    def _live_writes(self) -> Iterator[_Write]:
        """Yield the committed writes that make up the table, newest first."""
        for name in sorted(files.list_entry_names(self.spark, self.path), reverse=True):
            match = _WRITE_NAME_PATTERN.fullmatch(name)
            if match and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                yield _Write(int(match[1]), f"{self.path}/{name}")
                if match[2] == "full":
                    return


class KeyedTable(Table):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and readers select the latest row per key. Writes are
    compacted periodically to keep reads cheap.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the latest row for each key, excluding deleted keys."""
        return self._merged(list(self._live_writes())).drop("_write", "_deleted")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` (one row per key) and return the stored rows."""
        metadata_exprs = alias_expressions(
            _write=f"{self.next_batch_id()}L", _deleted="false"
        )
        return (
            super()
            .replace(df.selectExpr("*", *metadata_exprs), partition_by)
            .select(*df.columns)
        )

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, deleted: str | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key.

        ``deleted`` names a boolean column that marks keys to delete instead.
        """
        if (version := self._number_for(df, batch_id)) is None:
            return
        versioned_df = df.selectExpr(
            *(identifier(column) for column in df.columns if column != deleted),
            *alias_expressions(_write=f"{version}L", _deleted=deleted or "false"),
        )
        self._write(versioned_df, version, "delta")
        if len(writes := list(self._live_writes())) > _UPSERTS_PER_COMPACTION:
            self._write(self._merged(writes), version, "full")

    def _merged(self, writes: list[_Write]) -> DataFrame:
        df = self._read(writes)
        if len(writes) > 1:
            latest_row = F.max_by(F.struct(*df.columns), "_write").alias("newest")
            df = df.groupBy(*self.key).agg(latest_row).select("newest.*")
        return df.filter("NOT _deleted")


class Store:
    """The output folder of a job; without one, a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_staging_path(spark)
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return self._tables.setdefault(name, Table(self.spark, f"{self.folder}/{name}"))

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a handle to the keyed table ``name``, which may not exist yet."""
        return self._tables.setdefault(
            name, KeyedTable(self.spark, f"{self.folder}/{name}", key)
        )

    def publish(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite a table and return the stored rows.

        If ``key`` is given, duplicate keys are reported in ``<name>_repeated_keys``.
        """
        stored_df = self.table(name).replace(df)
        if key:
            self.report(f"{name}_repeated_keys", repeated_keys(stored_df, key))
        return stored_df

    def report(self, name: str, findings: DataFrame) -> int:
        """Overwrite a findings table, log a warning if it is non-empty, and return its row count."""
        table = self.table(name)
        if count := table.replace(findings).count():
            _log.warning("%d findings in %s", count, table.path)
        return count
