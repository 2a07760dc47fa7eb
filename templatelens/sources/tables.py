"""Schemas, Parquet readers and repartitioning helpers for the input tables."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

# Cap the micro-batch size so that a restart during a backlog reprocesses a bounded amount of data.
BYTES_PER_BATCH = 64 * 1024**3
# A shuffle is not worthwhile if the estimated runtime is within this factor of a balanced run.
_SKEW_TOLERANCE = 1.15

_COLUMN_CATALOG_SCHEMA = """
    table_catalog string, table_schema string, table_name string, column_name string,
    ordinal_position int, column_default string, is_nullable string, data_type string,
    character_maximum_length bigint, character_octet_length bigint, numeric_precision bigint,
    numeric_scale bigint, datetime_precision bigint"""

_STORED_ROW_SCHEMA = """
    table_schema string, table_name string, row_key bigint, loaded_at timestamp_ntz,
    date_cells array<struct<column_name: string, cell_value: timestamp_ntz>>,
    text_cells array<struct<column_name: string, cell_value: string>>"""

SCHEMAS = {
    "factory_templates": """
        template_id bigint, factory_id bigint, description string, exported_at timestamp_ntz,
        body string""",
    "parameter_files": """
        file_id bigint, factory_id bigint, stage_name string, saved_at timestamp_ntz,
        body string""",
    "left_objects": """
        object_id bigint, schema_name string, object_name string, parent_object_id bigint,
        object_type string, type_desc string, create_date timestamp_ntz,
        modify_date timestamp_ntz""",
    "left_partitions": """
        partition_id bigint, object_id bigint, index_id int, partition_number int,
        row_count bigint""",
    "left_columns": f"{_COLUMN_CATALOG_SCHEMA}, collation_name string",
    "left_rows": f"row_id bigint, {_STORED_ROW_SCHEMA}",
    "right_tables": """
        table_catalog string, table_schema string, table_name string, table_owner string,
        table_type string, is_transient string, row_count bigint, size_bytes bigint,
        retention_time bigint, created timestamp_ntz, last_altered timestamp_ntz,
        last_ddl timestamp_ntz, last_ddl_by string, table_comment string, is_temporary string,
        is_iceberg string, is_dynamic string""",
    "right_columns": f"""{_COLUMN_CATALOG_SCHEMA}, is_identity string, identity_start string,
        identity_increment string, column_comment string""",
    "right_rows": f"row_id bigint, table_catalog string, {_STORED_ROW_SCHEMA}",
    "profile_lines": """
        file_id bigint, line_no int, side string, exported_at timestamp_ntz, line_text string""",
    "match_reviews": """
        review_id bigint, left_schema string, left_name string, right_catalog string,
        right_schema string, right_name string, is_same boolean, reviewed_at timestamp_ntz""",
}
SCHEMAS["loader_templates"] = SCHEMAS["factory_templates"]
SCHEMAS["loader_parameter_files"] = SCHEMAS["parameter_files"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    The schema is inferred for tables that have no entry in :data:`SCHEMAS`.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up files as they appear."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # The file stream source rejects a plain path to a single file; a glob matches a file or folder.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has too few splits to utilize the cluster.

    Documents compress well, so even a small file can be expensive to parse. A large input already
    has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def rebalance_partitions(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Repartition compute-heavy rows evenly by ``key`` if their splits would leave cores idle.

    This happens with a few large row groups, or with slightly more splits than cores. An input
    with many splits per core is balanced by task scheduling and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    split_counts = (
        df.selectExpr("spark_partition_id() AS split").groupBy("split").count()
    )
    num_splits, max_split_rows, total_rows = split_counts.selectExpr(
        "count(*)", "max(count)", "sum(count)"
    ).first()
    if not num_splits:
        return df
    avg_core_rows = total_rows / parallelism
    max_core_rows = min(
        math.ceil(num_splits / parallelism) * max_split_rows,
        avg_core_rows + max_split_rows,
    )
    if max_core_rows <= _SKEW_TOLERANCE * avg_core_rows:
        return df
    return df.repartition(parallelism * math.ceil(avg_core_rows / rows_per_task), key)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\[\]{}*?])", r"\\\1", path)
