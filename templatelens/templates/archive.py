"""Store the history of all shredded tables as one replaceable snapshot per template."""

import math
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import literal, literals, alias_expressions
from templatelens.operators.diff import normalized_key_expr
from templatelens.operators.keys import repeated_keys
from templatelens.operators.schemas import build_column_catalog
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store, Table
from templatelens.templates.documents import get_latest_per_factory
from templatelens.templates.shredded import TABLES, ShreddedTable

TEMPLATES_PER_RANGE = 16_384
# Larger loads use wider id ranges instead of more partitions.
MAX_RANGES_PER_LOAD = 1024

_SNAPSHOT_KEY = ["template_id", "load_id"]
_PARTITION_COLUMNS = ["load_id", "id_range"]
_PARTITION_NAME_EXPR = "concat(load_id, '/', id_range)"


class SnapshotSelection:
    """A subset of an archive's snapshots, read with partition pruning.

    ``snapshots`` contains rows of :meth:`SnapshotArchive.snapshots` and may have extra columns.
    Only the partition names, which Spark lists anyway, are collected to the driver.
    """

    def __init__(self, store: Store, snapshots: DataFrame):
        self._store = store
        self.snapshots = stage(snapshots)
        partitions_df = self.snapshots.selectExpr(_PARTITION_NAME_EXPR).distinct()
        self.folders = sorted(name for (name,) in partitions_df.collect())

    def in_folders(self, table_name: str) -> DataFrame:
        """Return all rows of a shredded table in the selected partitions, with their ``load_id``."""
        partition_filter = (
            f"{_PARTITION_NAME_EXPR} IN ({literals(self.folders) or 'NULL'})"
        )
        return (
            _history_table(self._store, table_name)
            .read()
            .filter(partition_filter)
            .drop("id_range")
        )

    def table(self, table_name: str) -> DataFrame:
        """Return a shredded table's rows for the selected snapshots, with their ``factory_id``."""
        snapshots_df = self.snapshots.select("factory_id", *_SNAPSHOT_KEY)
        return snapshots_df.join(self.in_folders(table_name), _SNAPSHOT_KEY).drop(
            "load_id"
        )


class SnapshotArchive:
    """One history table per shredded table, plus a manifest of the snapshots they contain.

    Templates are written in batch loads. A load appends to every history table and then commits its
    templates to the manifest, which atomically publishes all their tables and supersedes any earlier
    snapshots of the same templates. Rows from an incomplete load are never committed.

    Partitioning by snapshot would create millions of small files. Instead, each load is partitioned
    into equal-width id ranges averaging ``templates_per_range`` snapshots, and the manifest records
    each snapshot's range. Higher ids are newer, so reads of recent snapshots prune old ranges.
    """

    def __init__(self, store: Store, templates_per_range: int = TEMPLATES_PER_RANGE):
        if templates_per_range < 1:
            raise ValueError("templates_per_range must be positive")
        self._store = store
        self._snapshots = store.keyed_table("snapshots", ["template_id"])
        self._templates_per_range = templates_per_range

    def add(self, templates: DataFrame) -> str:
        """Upsert the snapshots of sound parsed templates and return the load id.

        ``templates`` is read once per table, so it should come from ``stage_for_shredding``.
        """
        return self._load(
            templates, lambda table: table.build(templates), self._snapshots.upsert
        )

    def replace(self, templates: DataFrame) -> str:
        """Like :meth:`add`, but atomically remove all other snapshots from the manifest."""
        return self._load(
            templates, lambda table: table.build(templates), self._snapshots.replace
        )

    def withdraw(self, templates: DataFrame) -> None:
        """Remove the snapshot of each ``template_id`` from the manifest, if present."""
        matched_df = self.snapshots().join(templates, "template_id", "left_semi")
        self._snapshots.upsert(
            matched_df.withColumn("is_gone", F.lit(True)), deleted="is_gone"
        )

    def regroup(self, selection: SnapshotSelection) -> str:
        """Compact the selected snapshots by copying them into a new load, without reshredding.

        A single inactive factory keeps an entire old partition in use. Once the :meth:`latest`
        snapshots are compacted, readers can prune all earlier loads.
        """

        def read_table(table: ShreddedTable) -> DataFrame:
            return selection.table(table.name).drop("factory_id")

        return self._load(selection.snapshots, read_table, self._snapshots.upsert)

    def snapshots(self) -> DataFrame:
        """Return the manifest: ``template_id``, ``factory_id``, ``load_id`` and ``id_range``."""
        return self._snapshots.read()

    def select(self, requested_df: DataFrame) -> SnapshotSelection:
        """Select the existing snapshots that match on ``template_id``, keeping the input columns."""
        manifest_df = self.snapshots().drop(
            *set(requested_df.columns) - {"template_id"}
        )
        return SnapshotSelection(
            self._store, requested_df.join(manifest_df, "template_id")
        )

    def latest(self) -> SnapshotSelection:
        """Select the snapshot with the highest template id for each factory."""
        return SnapshotSelection(self._store, get_latest_per_factory(self.snapshots()))

    def loads(self, table_name: str) -> DataFrame:
        """Return a shredded table's rows with their ``load_id``, even if not in the manifest."""
        return _history_table(self._store, table_name).read().drop("id_range")

    def history(self, table_name: str) -> DataFrame:
        """Return a shredded table's rows for all snapshots in the manifest."""
        return (
            self.loads(table_name)
            .join(self.snapshots(), _SNAPSHOT_KEY, "left_semi")
            .drop("load_id")
        )

    def snapshot(self, template_id: int) -> dict[str, DataFrame]:
        """Return one template's shredded tables by name, without the snapshot key columns."""
        id_filter = F.col("template_id") == template_id
        selection = SnapshotSelection(self._store, self.snapshots().filter(id_filter))
        if not selection.folders:
            raise LookupError(f"template {template_id} has no snapshot")
        return {
            t.name: selection.in_folders(t.name).filter(id_filter).drop(*_SNAPSHOT_KEY)
            for t in TABLES
        }

    def read_costs(self, selection: SnapshotSelection) -> DataFrame:
        """Report a selection's read amplification as row counts per partition and table.

        Partitions with no ``selected_snapshots`` are pruned. Consider calling :meth:`regroup` when
        ``rows_read`` far exceeds ``rows_selected``.
        """
        selected_df = selection.snapshots.selectExpr(
            "template_id", "true AS is_selected"
        ).distinct()
        manifest_df = stage(self.snapshots().join(selected_df, "template_id", "left"))
        range_aggs = alias_expressions(
            first_template_id="min(template_id)",
            last_template_id="max(template_id)",
            snapshots="count(*)",
            selected_snapshots="count(is_selected)",
        )
        ranges_df = manifest_df.groupBy(*_PARTITION_COLUMNS).agg(
            *map(F.expr, range_aggs)
        )
        count_aggs = {"rows_read": "count(*)", "rows_selected": "count(is_selected)"}
        counts_df = (
            _union_tables(TABLES, selection.in_folders, lambda table, df: [])
            .join(manifest_df, _SNAPSHOT_KEY)
            .groupBy(*_PARTITION_COLUMNS, "table_name")
            .agg(*map(F.expr, alias_expressions(**count_aggs)))
        )
        costs_df = _explode_table_names(ranges_df).join(
            counts_df, [*_PARTITION_COLUMNS, "table_name"], "left"
        )
        return costs_df.fillna(0, list(count_aggs)).drop(*_PARTITION_COLUMNS)

    def columns(self) -> DataFrame:
        """Return the columns of all history tables, with their data types and key positions."""
        return build_column_catalog(
            {table.name: self.loads(table.name).drop("load_id") for table in TABLES},
            {table.name: ("template_id", *table.key) for table in TABLES},
        )

    def row_counts(self) -> DataFrame:
        """Return the row count for each snapshot and history table."""
        history_df = _union_tables(TABLES, self.loads, lambda table, df: [])
        counts_df = history_df.groupBy(*_SNAPSHOT_KEY, "table_name").agg(
            F.count("*").alias("row_count")
        )
        return (
            _explode_table_names(self.snapshots())
            .join(counts_df, [*_SNAPSHOT_KEY, "table_name"], "left")
            .selectExpr(
                "template_id",
                "table_name",
                "factory_id",
                "coalesce(row_count, 0) AS row_count",
            )
        )

    def repeated_keys(self, load_id: str) -> DataFrame:
        """Find duplicate keys within each table and snapshot of a load.

        Keys are scoped to a template, so each template's keys are first aggregated into a list of
        hashes. The full keys are fetched and shuffled only for groups with duplicate hashes.
        """

        def read_keys(tables: Sequence[ShreddedTable]) -> DataFrame:
            keys_df = _union_tables(
                tables,
                self.loads,
                lambda t, df: alias_expressions(row_key=normalized_key_expr(df, t.key)),
            )
            return keys_df.filter(F.col("load_id") == load_id)

        group_columns = ["template_id", "table_name"]
        candidates_df = stage(
            read_keys(TABLES)
            .groupBy(*group_columns)
            .agg(F.collect_list(F.xxhash64("row_key")).alias("hashes"))
            .filter("size(array_distinct(hashes)) < size(hashes)")
            .select(*group_columns)
        )
        table_names = {
            name for (name,) in candidates_df.select("table_name").distinct().collect()
        }
        keys_df = read_keys(
            [table for table in TABLES if table.name in table_names] or TABLES[:1]
        )
        return repeated_keys(
            keys_df.join(candidates_df, group_columns, "left_semi"),
            [*group_columns, "row_key"],
        )

    def _load(
        self,
        templates: DataFrame,
        get_rows: Callable[[ShreddedTable], DataFrame],
        commit: Callable[[DataFrame], object],
    ) -> str:
        """Append to all history tables, then ``commit`` the snapshots to the manifest.

        Rows are rebalanced by id range; otherwise every task would write a small file to every
        partition. Only large tables in a single-range load skip this shuffle.
        """
        # The letter prefix stops Spark from inferring a numeric type for the partition column.
        load_id = f"x{uuid.uuid4().hex}"
        stats_df = templates.selectExpr(
            "count(*)", "min(template_id)", "max(template_id)"
        )
        count, min_id, max_id = stats_df.first()
        n_ranges = min(
            math.ceil(count / self._templates_per_range), MAX_RANGES_PER_LOAD
        )
        id_range = "0"
        if n_ranges > 1:
            id_range = f"int((template_id - {min_id}BD) DIV {(max_id - min_id) // n_ranges + 1})"
        partition_exprs = alias_expressions(load_id=literal(load_id), id_range=id_range)

        def append_history(table: ShreddedTable) -> None:
            df = get_rows(table).selectExpr("*", *partition_exprs)
            if n_ranges > 1 or not table.is_bulky:
                df = df.hint("rebalance", "id_range")
            _history_table(self._store, table.name).append(
                df, partition_by=_PARTITION_COLUMNS
            )

        run_concurrently(
            self._store.spark, *(partial(append_history, table) for table in TABLES)
        )
        commit(templates.selectExpr("template_id", "factory_id", *partition_exprs))
        return load_id


def _history_table(store: Store, table_name: str) -> Table:
    return store.table(f"history/{table_name}")


def _explode_table_names(df: DataFrame) -> DataFrame:
    table_names = literals(table.name for table in TABLES)
    return df.selectExpr("*", f"explode(array({table_names})) AS table_name")


def _union_tables(
    tables: Sequence[ShreddedTable],
    read_table: Callable[[str], DataFrame],
    get_extra_columns: Callable[[ShreddedTable, DataFrame], list[str]],
) -> DataFrame:
    dfs = []
    for table in tables:
        df = read_table(table.name)
        table_name_expr = f"{literal(table.name)} AS table_name"
        dfs.append(
            df.selectExpr(
                *_SNAPSHOT_KEY, table_name_expr, *get_extra_columns(table, df)
            )
        )
    return reduce(DataFrame.union, dfs)
