"""Dynamic pivots: wide tables whose columns are discovered from the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.arrays import deduplicate_consecutive
from templatelens.functions.sql import (
    identifier,
    let,
    literal,
    literals,
    alias_expressions,
    struct,
)


def discover_columns(df: DataFrame, pivot_col: str) -> list[str]:
    """Return the sorted distinct values of ``pivot_col``, for use as column names."""
    return sorted(row[0] for row in df.select(pivot_col).distinct().collect())


def collect_cell_map(
    df: DataFrame, key_cols: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Return one row per key with ``cells``, a map from ``pivot_col`` to its maximum ``value_col``."""
    sorted_desc_expr = f"sort_array(collect_list(struct({pivot_col} AS name, {value_col} AS value)), false)"
    cells_expr = f"map_from_entries({deduplicate_consecutive(sorted_desc_expr, lambda cell: f'{cell}.name')})"
    return df.groupBy(*key_cols).agg(F.expr(cells_expr).alias("cells"))


def pivot_cells(cell_map_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand the ``cells`` map from :func:`collect_cell_map` into ``columns``.

    A key column whose name collides with one of them is prefixed with underscores.
    """
    key_exprs = {}
    for column in cell_map_df.drop("cells").columns:
        alias = column
        while alias in columns:
            alias = f"_{alias}"
        key_exprs[alias] = identifier(column)
    cell_exprs = (F.expr(f"cells[{literal(column)}]") for column in columns)
    return cell_map_df.select(*key_exprs.values(), *cell_exprs).toDF(
        *key_exprs, *columns
    )


def describe_columns(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null and distinct values of the string ``columns`` in one scan.

    Only non-null cells are unpivoted and shuffled, since these tables are sparse.
    """
    values_expr = f"CAST(array({', '.join(map(identifier, columns))}) AS array<string>)"
    non_null_indices_expr = (
        "array_compact(transform(cells, (cell, i) -> IF(cell IS NULL, NULL, i)))"
    )
    cells_expr = f"transform({non_null_indices_expr}, i -> {struct(position='i', value='cells[i]')})"
    counts_df = (
        wide_df.selectExpr(f"inline({let('cells', values_expr, cells_expr)})")
        .groupBy("position")
        .agg(
            F.expr("count(*) AS filled_rows"),
            F.expr("count(DISTINCT value) AS distinct_values"),
        )
    )
    column_names_expr = f"CAST(array({literals(columns)}) AS array<string>)"
    return (
        wide_df.agg(F.expr("count(*) AS total_rows"))
        .selectExpr(
            "total_rows", f"posexplode({column_names_expr}) AS (position, column_name)"
        )
        .join(counts_df, "position", "left")
        .selectExpr(
            "column_name",
            *alias_expressions(
                column_position="position + 1",
                filled_rows="coalesce(filled_rows, 0)",
                distinct_values="coalesce(distinct_values, 0)",
            ),
            "total_rows",
        )
    )
