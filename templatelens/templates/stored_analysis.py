"""Analyze an import from its stored tables, without re-reading the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.functions.text import name_list
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store
from templatelens.templates import comparison, lineage
from templatelens.templates.history import PAIR_COLUMNS, with_predecessors
from templatelens.templates.importer import TemplateImporter


def analyze(importer: TemplateImporter, store: Store) -> DataFrame:
    """Overwrite both lineage tables and the latest diff, and return a summary per factory.

    The diff compares each factory's last two snapshots; ``diff_cells`` and ``changed_tables``
    are null if it has only one. The imported tables are not modified.
    """

    def read_table(name: str) -> DataFrame:
        return current.table(name).drop("template_id")

    def publish_latest_diff() -> DataFrame:
        pairs = latest_snapshots.filter("left_template_id IS NOT NULL").select(
            *PAIR_COLUMNS
        )
        differences = comparison.compare_archived_pairs(importer.archive, pairs)
        return comparison.publish_differences(differences, store)

    def aggregate_by_factory(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy("factory_id").agg(
            *map(F.expr, alias_expressions(**agg_exprs))
        )

    current = importer.current()
    latest_snapshots = stage(
        with_predecessors(importer.archive.snapshots()).filter("position = group_size")
    )
    copy_lineage, dataflow_lineage, diff_cells = run_concurrently(
        store.spark,
        lambda: store.publish(
            "copy_lineage", lineage.build_stored_copy_lineage(read_table)
        ),
        lambda: store.publish("dataflow_lineage", lineage.dataflow_lineage(read_table)),
        publish_latest_diff,
    )
    copy_aggs = dict(
        copy_rows="count(*)", new_copy_rows="count_if(to_new_warehouse = 'Yes')"
    )
    dataflow_aggs = dict(
        dataflow_rows="count(*)",
        new_dataflow_rows="count_if(uses_new_warehouse = 'Yes')",
    )
    diff_aggs = dict(
        cells="count(*)", changed_tables=name_list("table_name", distinct=True)
    )
    return (
        latest_snapshots.join(
            aggregate_by_factory(copy_lineage, **copy_aggs), "factory_id", "left"
        )
        .join(
            aggregate_by_factory(dataflow_lineage, **dataflow_aggs),
            "factory_id",
            "left",
        )
        .join(aggregate_by_factory(diff_cells, **diff_aggs), "factory_id", "left")
        .fillna(0, [*copy_aggs, *dataflow_aggs, "cells"])
        .selectExpr(
            "factory_id",
            "right_template_id AS template_id",
            "left_template_id AS previous_template_id",
            "group_size AS snapshot_count",
            *copy_aggs,
            *dataflow_aggs,
            "IF(left_template_id IS NULL, NULL, cells) AS diff_cells",
            "changed_tables",
        )
    )
