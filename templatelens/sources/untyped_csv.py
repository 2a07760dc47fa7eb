"""Import CSV exports that have no declared schema.

Column names come from the header, and types are inferred from every value in every file. This takes
two passes over the files, neither of which shuffles the rows. Quoted fields may contain line
breaks, so Spark reads each file in a single task. If a file is too large for that, the export is
read in splits by :mod:`~templatelens.sources.csv_records`, which produces the same rows.
"""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from templatelens.functions.sql import (
    identifier,
    literal,
    literals,
    alias_expressions,
    struct,
)
from templatelens.operators.narrowest_types import (
    count_values,
    infer_types,
    cast_columns,
)
from templatelens.session import run_concurrently
from templatelens.sources import files
from templatelens.sources.csv_exports import read_csv
from templatelens.sources.csv_records import Dialect, read_records
from templatelens.sources.store import Store
from templatelens.sources.tables import escape_glob

SPLIT_ABOVE_BYTES = 1024**3

_EXTENSION_PATTERN = re.compile(r"(?i)\.(?:csv|tsv|txt)(?:\.\w+)?$")
_COUNT_COLUMNS = ["row_count", "null_count", "distinct_count"]


def import_folder(
    folder: str, store: Store, delimiter: str = ",", quote: str = '"'
) -> DataFrame:
    """Run :func:`import_table` on each file and subfolder, using its name without the extension.

    The combined column profiles overwrite the ``columns`` table. They are returned without
    ``allows_null``, which can be derived from ``null_count``.
    """
    entries = [
        name
        for name in files.list_entry_names(store.spark, folder)
        if name[0] not in "._"
    ]
    table_paths = {
        _EXTENSION_PATTERN.sub("", entry): f"{folder}/{entry}" for entry in entries
    }
    if not entries or len(table_paths) < len(entries):
        raise ValueError(
            f"{folder} must hold exports with distinct names, but has {entries}"
        )
    import_jobs = (
        partial(import_table, *export, store, delimiter, quote)
        for export in table_paths.items()
    )
    profiles_df = reduce(DataFrame.union, run_concurrently(store.spark, *import_jobs))
    return store.publish("columns", profiles_df).drop("allows_null")


def import_table(
    name: str, path: str, store: Store, delimiter: str = ",", quote: str = '"'
) -> DataFrame:
    """Overwrite ``tables/<name>`` with typed rows from a file or folder and return column profiles.

    Duplicate rows are preserved. Counts are computed from the stored table. A malformed record
    fails the import before anything is written, leaving any existing table intact.
    """
    raw_df = read_as_strings(store.spark, path, delimiter, quote)
    column_types = infer_types(raw_df)
    stored_df = store.publish(f"tables/{name}", cast_columns(raw_df, column_types))
    column_structs = (
        struct(
            source_table=literal(name),
            column_name=literal(column.column_name),
            column_no=str(column.column_no),
            inferred_type=literal(column.inferred_type),
            max_length=f"{column.max_length}L",
            allows_null=str(column.allows_null),
        )
        for column in column_types
    )
    metadata_df = store.spark.sql(f"SELECT inline(array({', '.join(column_structs)}))")
    profiles_df = metadata_df.join(count_values(stored_df), "column_no", "left").fillna(
        0, _COUNT_COLUMNS
    )
    return profiles_df.select(*metadata_df.columns, *_COUNT_COLUMNS)


def read_as_strings(
    spark: SparkSession, path: str, delimiter: str = ",", quote: str = '"'
) -> DataFrame:
    """Read a file, or all files under a folder, as string columns named by the header.

    Empty fields become null whether or not they are quoted. The literal NULL stays a string, values
    are not trimmed, and blank lines are skipped. The job fails on a record with the wrong field
    count or a stray quote, on mismatched headers, and on empty or duplicate column names.
    """
    dialect = Dialect(delimiter, quote)
    df = read_csv(
        spark, path, inferSchema="false", sep=delimiter, quote=quote, escape=quote
    )
    if not df.columns:
        raise ValueError(f"{path} has no header")
    if _has_large_file(spark, path):
        df = _records_to_columns(read_records(spark, path, dialect), df.columns)
    return df.selectExpr(
        *alias_expressions(**{c: f"nullif({identifier(c)}, '')" for c in df.columns})
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    if files.total_bytes(spark, path) <= SPLIT_ABOVE_BYTES:
        return False
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    return not files_df.filter(f"length > {SPLIT_ABOVE_BYTES}").isEmpty()


def _records_to_columns(records: DataFrame, names: list[str]) -> DataFrame:
    """Expand non-header records into named columns. Malformed records raise on evaluation."""

    def lowercase_array(array_expr: str) -> str:
        return f"transform({array_expr}, text -> lower(text))"

    error_expr = f"""CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN size(fields) <> {len(names)} THEN 'expected {len(names)} fields'
        WHEN is_header AND {lowercase_array("fields")} <> {lowercase_array(f"array({literals(names)})")}
            THEN 'the header is unlike the others, or has an empty or repeated name' END"""
    raise_expr = (
        f"raise_error(concat('line ', line_no, ' of ', file, ': ', {error_expr}))"
    )
    column_exprs = alias_expressions(
        **{name: f"get(fields, {index})" for index, name in enumerate(names)}
    )
    return records.filter(
        f"IF({error_expr} IS NULL, NOT is_header, {raise_expr})"
    ).selectExpr(*column_exprs)
