"""Trace reconciliation mismatches to their upstream loads and affected downstream tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.text import fold, matches, name_list
from templatelens.operators.graphs import find_nearest_origins
from templatelens.operators.joins import Lookup
from templatelens.session import run_concurrently, stage
from templatelens.templates.lineage import as_graph
from templatelens.templates.triggers import STARTED


def find_mismatch_loaders(mismatches: DataFrame, copy_lineage: DataFrame) -> DataFrame:
    """Find the copy activities that load each mismatching table into the new warehouse.

    Each activity is listed with its started triggers. A table with no loader gets one row with null
    loader columns. Many factories may load the same table, so the mismatches are the lookup side of
    the join, which avoids repartitioning the loaders by table.
    """
    started_trigger = f"IF({matches('runtime_state', STARTED)}, trigger_name, NULL)"
    loader_key = ["table_name", "factory_id", "workflow", "activity"]
    all_loaders = (
        copy_lineage.filter("to_new_warehouse = 'Yes'")
        .withColumn("table_name", F.expr(fold("output_table")))
        .groupBy(*loader_key)
        .agg(
            F.expr(name_list(started_trigger, distinct=True)).alias("started_triggers")
        )
    )
    loaders, mismatch_lookup = run_concurrently(
        mismatches.sparkSession,
        lambda: stage(all_loaders),
        lambda: Lookup(mismatches, ["table_name"]),
    )
    tables_with_loader = loaders.select("table_name").distinct()
    tables_without_loader = mismatch_lookup.entries.join(
        tables_with_loader, "table_name", "left_anti"
    )
    return (
        mismatch_lookup.join(loaders, spread_by="factory_id")
        .unionByName(tables_without_loader, allowMissingColumns=True)
        .select(*loader_key, "mismatch_days", "started_triggers")
    )


def find_downstream_tables(mismatches: DataFrame, table_edges: DataFrame) -> DataFrame:
    """Return the mismatching tables and all downstream tables, each with its nearest cause."""
    edges, origins = run_concurrently(
        mismatches.sparkSession,
        lambda: stage(as_graph(table_edges)),
        lambda: stage(mismatches.selectExpr("table_name AS node")),
    )
    return find_nearest_origins(edges, origins).selectExpr(
        "node AS table_name", "hops", "origin AS nearest_cause"
    )
