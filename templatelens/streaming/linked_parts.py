"""Streaming import of linked exports whose parts arrive incrementally and in any order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.operators.fetching import ORIGIN_COLUMN, fetch_rows_by_key, origin
from templatelens.session import stage, staging
from templatelens.sources import mounted
from templatelens.sources.store import KeyedTable, Store
from templatelens.sources.template_files import (
    list_parts,
    read_listed_parts,
    stream_linked_parts,
)
from templatelens.streaming.arrivals import process_new_files
from templatelens.streaming.runner import StreamRunner, await_all
from templatelens.templates.archive import SnapshotArchive
from templatelens.templates.linked_sets import PART_KEY, ValidatedSets, parse_parts


def import_arriving_files(folder: str, runner: StreamRunner) -> DataFrame:
    """Import the part files in a folder, as in :func:`import_arriving_parts`.

    Mounted folders are listed and read on the executors. A store that started with Spark's built-in
    file stream source keeps using it, because only its checkpoint records which files were read.
    """
    spark = runner.store.spark
    root = mounted.resolve_mounted_path(spark, folder)
    if not root or runner.has_started("linked_parts"):
        return import_arriving_parts(stream_linked_parts(spark, folder), runner)
    write_batch = _make_batch_writer(runner.store)
    process_new_files(
        runner,
        "arrived_files",
        lambda: list_parts(spark, root).filter("length > 0"),
        lambda listing_df, batch_id: write_batch(
            read_listed_parts(listing_df), batch_id
        ),
    )
    return _part_status_table(runner.store).read()


def import_arriving_parts(parts: DataFrame, runner: StreamRunner) -> DataFrame:
    """Sync a store's snapshots with the valid sets received so far and return each part's status.

    Parts do not carry a total count, so a set is revalidated whenever one of its parts arrives. The
    new part may complete, extend or invalidate the set; an invalid set's snapshot is withdrawn. A
    resent part supersedes versions exported earlier, which is how a failed set is repaired. The
    result does not depend on micro-batch boundaries.

    Each part is parsed once and stored in ``received_parts``. A batch fetches and shreds only the
    affected sets, and upserts their rows into ``part_status`` and ``unfinished_sets``.
    """
    await_all(runner.start("linked_parts", parts, _make_batch_writer(runner.store)))
    return _part_status_table(runner.store).read()


def _part_status_table(store: Store) -> KeyedTable:
    return store.keyed_table("part_status", PART_KEY)


def _make_batch_writer(store: Store) -> Callable[[DataFrame, int], None]:
    archive = SnapshotArchive(store)
    received_table = store.table("received_parts")
    unfinished_table = store.keyed_table("unfinished_sets", ["template_id"])
    status_table = _part_status_table(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_exprs = alias_expressions(batch_id=f"{batch_id}L", receipt="uuid()")
        received_table.append(
            parse_parts(batch_df).selectExpr("*", *metadata_exprs), batch_id
        )
        with staging(store.spark):
            sets = ValidatedSets(
                _latest_parts_of_affected_sets(received_table.read(), batch_id)
            )
            load_id = archive.add(sets.sound_templates())
            archive.withdraw(sets.failed())
            validation_df = sets.verdicts.withColumn("is_sound", F.isnull("problem"))
            unfinished_table.upsert(validation_df, batch_id, deleted="is_sound")
            references = archive.loads("activity_references").filter(
                F.col("load_id") == load_id
            )
            status_table.upsert(sets.describe_parts(references), batch_id)

    return write_batch


def _latest_parts_of_affected_sets(received_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the latest parts of the sets in a batch, selected without reading resource payloads."""
    metadata_df = received_df.select(
        "receipt", "batch_id", *PART_KEY, "exported_at", origin(received_df)
    )
    affected_ids = received_df.filter(F.col("batch_id") == batch_id).select(
        "template_id"
    )
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(PART_KEY)} ORDER BY exported_at DESC) AS age"
    ranked_df = metadata_df.join(affected_ids, "template_id", "left_semi").selectExpr(
        "*", rank_expr
    )
    latest_df = stage(ranked_df.filter("age = 1"))
    batch_ids = [
        value for (value,) in latest_df.select("batch_id").distinct().collect()
    ]
    pruned_df = received_df.filter(F.col("batch_id").isin(batch_ids))
    return fetch_rows_by_key(
        pruned_df, latest_df.select("receipt", ORIGIN_COLUMN), "receipt", lambda df: df
    )
