"""Read and write typed tables in a CSV format that round-trips exactly.

Files have a header and comma-separated fields. Fields are double-quoted where needed, and embedded
quotes are doubled. Null is written as an empty field and the empty string as ``""``, so both stay
distinct from the string NULL. Timestamps are rounded to milliseconds. Records use the same line
ending as the file's header, either LF or CRLF.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from templatelens.functions.sql import identifier
from templatelens.functions.times import round_to_millis
from templatelens.sources.tables import escape_glob

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSS]",
}


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: Column | str | None = None,
    line_end: str = "\n",
) -> None:
    """Export ``df`` to a new folder, with one subfolder per value of ``partition_by`` if given."""
    timestamp_columns = [
        column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
    ]
    df = df.withColumns(
        {
            column: F.expr(round_to_millis(identifier(column)))
            for column in timestamp_columns
        }
    )
    if partition_by is not None:
        # Partition by a copy so that the original column stays in the files.
        writer = df.withColumn("export", F.url_encode(partition_by)).write.partitionBy(
            "export"
        )
    else:
        writer = df.write
    writer.options(**_CSV_OPTIONS, lineSep=line_end).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str
) -> DataFrame:
    """Read a file, or all files under a folder, as one DataFrame.

    Without a ``schema`` the types are inferred, at the cost of an extra pass. A malformed record or
    a header that does not match the schema fails the job. ``options`` override the Spark CSV reader
    options, e.g. ``sep=";"``.
    """
    read_options = {
        "multiLine": True,
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "enforceSchema": False,
        "inferSchema": schema is None,
        # The reader maps unquoted empty fields to this sentinel, and the sentinel to null. With the
        # default (the empty string), quoted empty fields would also be read as null.
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.options(**_CSV_OPTIONS | read_options | options).csv(
        escape_glob(path), schema=schema
    )
