"""File helpers built on the Hadoop FileSystem API, which supports any storage Spark can read."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from templatelens.sources.tables import escape_glob

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_listing_lock = Lock()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the LF-delimited lines of a file, or of all files under a folder.

    Listing parallelism is capped because Spark would otherwise start one task per folder, which
    costs far more than the listing itself.
    """
    max_parallelism = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(int(original_parallelism), max_parallelism)
        )
        try:
            return spark.read.text(
                escape_glob(path), lineSep="\n", recursiveFileLookup=True
            )
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def relative_path_expr(spark: SparkSession, folder: str, uri: str) -> str:
    """Return SQL that converts the file ``uri`` from a scan to a path relative to ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    prefix_length = (
        len(fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")) + 1
    )
    return f"url_decode(replace(substr(parse_url({uri}, 'PATH'), {prefix_length + 1}), '+', '%2B'))"
