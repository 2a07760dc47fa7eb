"""Incremental file discovery for very large folders, without holding their paths on the driver."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from templatelens.session import stage, staging
from templatelens.sources import files, mounted
from templatelens.sources.tables import escape_glob
from templatelens.streaming.runner import StreamRunner, await_all


def process_new_files(
    runner: StreamRunner,
    name: str,
    list_files: Callable[[], DataFrame],
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass each ``path`` discovered by ``list_files`` to ``write_batch`` in exactly one batch.

    New files are detected with an anti join and appended to a log called ``name``. The stream reads
    that log, so its checkpoint tracks a few log files per listing instead of every input file.
    """
    spark = runner.store.spark
    log_path = f"{runner.store.folder}/{name}"

    def log_new_files(*_args: object) -> None:
        logged_files = spark.read.schema(mounted.LISTING_SCHEMA).parquet(
            escape_glob(log_path)
        )
        with staging(spark):
            new_files = stage(
                list_files().join(logged_files.hint("merge"), "path", "left_anti")
            )
            if not new_files.isEmpty():
                new_files.write.mode("append").parquet(log_path)

    fs, hadoop_path = files.get_fs_and_path(spark, log_path)
    fs.mkdirs(hadoop_path)
    log_new_files()
    reader = spark.readStream.schema(mounted.LISTING_SCHEMA).option(
        "maxFileAge", "36500d"
    )
    queries = [runner.start(name, reader.parquet(escape_glob(log_path)), write_batch)]
    if runner.interval:
        polling_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        queries.append(runner.start(f"{name}_listing", polling_stream, log_new_files))
    await_all(*queries)
