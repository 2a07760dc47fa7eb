"""Combine the rows of both warehouses into one DataFrame. Also supports streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import let, literal, struct
from templatelens.functions.text import fold, fold_columns
from templatelens.functions.times import format_millis, round_to_millis


def label_side(rows: DataFrame, side: str) -> DataFrame:
    """Add a ``side`` column and case-fold the catalog, schema and table names.

    ``table_catalog`` is null for a single-database warehouse.
    """
    if "table_catalog" not in rows.columns:
        rows = rows.selectExpr("*", "CAST(NULL AS STRING) AS table_catalog")
    return rows.selectExpr(
        f"{literal(side)} AS side",
        *fold_columns("table_catalog", "table_schema", "table_name"),
        "* EXCEPT (table_catalog, table_schema, table_name)",
    )


def union_sides(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Union the rows of both warehouses after labeling them with :func:`label_side`."""
    return label_side(left_rows, "left").unionByName(label_side(right_rows, "right"))


def date_cells(rows: DataFrame) -> DataFrame:
    """Return one row per named date cell, with ``cell_value`` and a case-folded ``column_name``."""
    return (
        rows.selectExpr("* EXCEPT (date_cells, text_cells)", "inline(date_cells)")
        .filter("column_name IS NOT NULL")
        .selectExpr("* EXCEPT (column_name)", *fold_columns("column_name"))
    )


def collect_column_names(rows: DataFrame, table_key: Sequence[str]) -> DataFrame:
    """Collect the sorted, case-folded column names of each non-empty table into ``columns``.

    Reads only the cell names, and deduplicates rows to their few distinct layouts before exploding.
    """
    names_expr = "flatten(array_compact(array(date_cells.column_name, text_cells.column_name))) AS names"
    return (
        rows.selectExpr(*table_key, names_expr)
        .distinct()
        .selectExpr(*table_key, "explode_outer(names) AS name")
        .groupBy(*table_key)
        .agg(F.expr(f"sort_array(collect_set({fold('name')})) AS columns"))
    )


def folded_cells() -> str:
    """Build an expression for a row's non-null cells as case-folded ``(name, value)`` strings.

    Only the first cell with each name is considered, and date cells precede text cells.
    Timestamps are rounded to milliseconds.
    """

    def normalize_cells(cells_column: str, value_expr: str) -> str:
        cell = struct(name=fold("_cell.column_name"), value=value_expr)
        return f"transform(coalesce({cells_column}, array()), _cell -> {cell})"

    date_cells = normalize_cells(
        "date_cells", format_millis(round_to_millis("_cell.cell_value"))
    )
    text_cells = normalize_cells("text_cells", fold("_cell.cell_value"))
    keep_condition = (
        "_cell.value IS NOT NULL AND array_position(_names, _cell.name) = _at + 1"
    )
    deduplicated = let(
        "_names", "_cells.name", f"filter(_cells, (_cell, _at) -> {keep_condition})"
    )
    return let("_cells", f"concat({date_cells}, {text_cells})", deduplicated)
