"""Store a tokenized corpus as Parquet that a data loader can read selectively.

``tokens/`` has one file per shard, sorted by ``doc_id``, with columns ``doc_id``, ``shard``,
``offset`` (the document's token offset in its shard), ``n_tokens`` and the list ``token_ids``.
Token ids are dictionary-encoded and the other columns delta-encoded. Row groups and pages have
bounded sizes and pages are indexed, so a range scan reads only the relevant pages, and metadata
queries read no token ids.

``shards/`` holds each shard's global token offset (``shard_start``), size and ``doc_id`` range. It
is written last, so its presence marks the corpus as complete.
"""

import json
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from templatelens.llm.frames import broadcast_if_small
from templatelens.llm.tasks import to_utf8_bytes
from templatelens.llm.tokenizer import Tokenizer
from templatelens.session import stage
from templatelens.sources.tables import escape_glob

# Spark decodes up to a row group of lists at once, using about ten times its size on disk.
ROW_GROUP_BYTES = 2 * 1024**2
PAGE_BYTES = 256 * 1024
MIN_SHARD_DOCS = 200
# Approximate maximum text size per shard, and therefore per task.
SHARD_BYTES = 512 * 1024**2

_SAMPLES_PER_SHARD = 1000
_METADATA_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    # Version 2 delta-encodes integer columns that are not dictionary-encoded.
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.dictionary.page.size": 4 * 1024**2,
    # Every page holds both small and large ids, so min/max statistics would never prune one.
    "parquet.column.statistics.enabled#token_ids.list.element": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.page.size.row.check.min": 16,
    "parquet.page.size.row.check.max": 128,
    "parquet.page.row.count.limit": 256,
}


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    end_id: int,
    n_shards: int | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode each text in full, append ``end_id`` and write the corpus to a new ``folder``.

    A null or empty text encodes to just the end id. Duplicate rows are kept; rows with the same id
    are ordered by text, and null ids sort first. Empty input gives an empty corpus. By default
    there is one shard per :data:`SHARD_BYTES` of text, and a small corpus gets up to one shard per
    shuffle partition. Texts are shuffled once, before encoding; token ids are never shuffled.
    """
    spark = docs.sparkSession
    encode = tokenizer.for_tasks(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        n_written = 0
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for ids in encode(batch.column("text")):
                ids = _append_end_token(ids, end_id)
                offsets = n_written + ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(ids)],
                        "shard": np.full(len(ids), shard, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": ids,
                    }
                )
                doc_ids = doc_ids[len(ids) :]
                n_written = offsets[-1]

    size_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
    }
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    (
        _partition_into_shards(texts, n_shards)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_shard, _schema())
        .write.options(**_PARQUET_OPTIONS, **size_options)
        .parquet(f"{folder}/tokens")
    )
    shards = (
        _read_tokens(spark, folder)
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("shard_tokens"),
            F.count("*").alias("shard_docs"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col("shard_tokens")
    shards.withColumn("shard_start", start).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``token_ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    shards = spark.read.parquet(f"{escape_glob(folder)}/shards").select(
        "shard", "shard_start"
    )
    joined = _read_tokens(spark, folder).join(broadcast_if_small(shards), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "token_ids"
    )


def compute_checksums(df: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian int32."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = batch.column("token_ids")
            ids = id_lists.values.to_numpy().astype("<i4", copy=False)
            bounds = pairwise(id_lists.offsets.to_pylist())
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    other_fields = [field for field in df.schema if field.name != "token_ids"]
    return df.mapInArrow(
        checksum_batches, StructType(other_fields).add("ids_crc32", "long")
    )


def _partition_into_shards(texts: DataFrame, n_shards: int | None) -> DataFrame:
    """Range-partition by ``doc_id`` into shards of roughly equal byte size.

    The boundaries are quantiles of the ids, weighted by text size. Each row is assigned to its
    shard by binary search.
    """
    sizes = stage(texts.selectExpr("doc_id", "length(text) + 1L AS size"))
    n_docs, total_bytes = sizes.selectExpr("count(*)", "coalesce(sum(size), 1)").first()
    if not n_shards:
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            min(n_partitions, n_docs // MIN_SHARD_DOCS), total_bytes // SHARD_BYTES + 1
        )
    # An average-sized text has a weight of at least 1. A hash of the id drives stochastic rounding.
    weight = f"size * {max(n_docs, _SAMPLES_PER_SHARD * n_shards) / total_bytes!r}D"
    n_copies = f"int({weight} + pmod(xxhash64(doc_id), {2**20}) / {2**20}D)"
    weighted = sizes.selectExpr(f"explode(array_repeat(doc_id, {n_copies})) AS doc_id")
    probabilities = [n / n_shards for n in range(1, n_shards + 1)]
    last_ids = weighted.approxQuantile("doc_id", probabilities, 0.05 / n_shards)[:-1]
    ends = F.from_json(F.lit(json.dumps(last_ids)), "array<double>")
    steps = F.lit([2**bit for bit in reversed(range(n_shards.bit_length()))])
    shard = F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(ends, n + step - 1) < F.col("doc_id"), n + step
        ).otherwise(n),
    )
    return texts.repartitionById(n_shards, shard)


def _schema() -> StructType:
    return StructType.fromDDL(_METADATA_SCHEMA).add(
        "token_ids", ArrayType(IntegerType(), False)
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_schema()).parquet(f"{escape_glob(folder)}/tokens")


def _append_end_token(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    ends = np.cumsum(ids.value_lengths().to_numpy())
    offsets = np.append(0, ends + np.arange(1, len(ids) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.insert(ids.flatten().to_numpy(), ends, end_id)
    )
