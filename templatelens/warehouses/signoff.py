"""Compute a migration verdict for each table in the source warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.functions.text import matches
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store
from templatelens.warehouses import catalogs, contents, drift, reconciliation
from templatelens.warehouses.catalogs import Warehouse
from templatelens.warehouses.rows import union_sides


def sign_off(left: Warehouse, right: Warehouse, store: Store) -> DataFrame:
    """Overwrite ``migration_verdicts`` with one row per table outside the system schemas.

    The first applicable verdict is used: ``missing`` if the target has no table of the same name,
    ``data_differs``, ``columns_differ``, ``unchecked`` if neither dates nor rows could be compared,
    or ``passed``. Date and row comparisons match on table name only, so tables with the same name
    share those results.

    Each side's rows are scanned three times: for cell names, for date cells and in full.
    """

    def compare_rows() -> tuple[DataFrame, DataFrame]:
        layout_counts = stage(
            contents.count_row_layouts(union_sides(left.rows, right.rows))
        )
        return layout_counts, contents.summarize_differences(
            left.rows, right.rows, layout_counts
        )

    daily_diffs, (layouts, diff_summary) = run_concurrently(
        store.spark,
        lambda: reconciliation.compare_best_columns(left, right),
        compare_rows,
    )
    left_tables = catalogs.list_tables(
        left.tables, layouts.filter("side = 'left'"), "sum(count)"
    )
    table_key = F.col("table_name").alias("table_key")
    match_counts = (
        catalogs.get_right_user_tables(right.tables)
        .groupBy("table_key")
        .agg(F.count("*").alias("match_count"))
    )
    column_issues = (
        drift.column_drift(left, right)
        .groupBy(F.col("left_object_id").alias("object_id"))
        .agg(F.expr("count_if(issue <> 'right_only') AS column_issues"))
    )
    # Wrap the day in a struct so that the distinct count includes a null day.
    mismatch_days = daily_diffs.groupBy(table_key).agg(
        F.expr(
            "count(DISTINCT IF(abs_diff > 0, struct(value_day), NULL)) AS mismatch_days"
        )
    )
    row_presence = layouts.groupBy(table_key).agg(
        F.expr("min(side) <> max(side) AS has_rows")
    )
    key_diff_counts = diff_summary.select(
        table_key, F.expr("left_only_keys + right_only_keys + changed_keys AS keys")
    )
    verdict_expr = """CASE
        WHEN match_count = 0 THEN 'missing'
        WHEN mismatch_days > 0 OR differing_keys > 0 THEN 'data_differs'
        WHEN column_issues > 0 THEN 'columns_differ'
        WHEN mismatch_days IS NULL AND differing_keys IS NULL THEN 'unchecked'
        ELSE 'passed' END"""
    verdicts = (
        catalogs.get_left_user_tables(left_tables)
        .filter(matches("object_type", "U"))
        .join(column_issues, "object_id", "left")
        .join(match_counts, "table_key", "left")
        .join(mismatch_days, "table_key", "left")
        .join(row_presence, "table_key", "left")
        .join(key_diff_counts, "table_key", "left")
        .fillna(0, ["match_count", "column_issues", "keys"])
        .selectExpr(
            "object_id",
            "schema_name",
            "object_name",
            "row_count",
            "match_count",
            "column_issues",
            "mismatch_days",
            "IF(has_rows, keys, NULL) AS differing_keys",
        )
        .selectExpr("*", *alias_expressions(verdict=verdict_expr))
    )
    return store.publish("migration_verdicts", verdicts)
