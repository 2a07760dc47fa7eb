"""Column-level diff of two versions of a keyed table.

Differences are reported per cell. Values are compared as strings normalized with ``fold``, null
differs from any string, and a row missing from one side is treated as all null on that side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.arrays import flat_map
from templatelens.functions.sql import (
    identifier,
    let,
    literals,
    alias_expressions,
    struct,
)
from templatelens.functions.text import fold
from templatelens.functions.times import format_millis, round_to_millis

# Diff types: a row missing on the left, a row missing on the right, and a changed cell.
LEFT_MISSING = "L_MISS"
RIGHT_MISSING = "R_MISS"
CHANGED = "COL_DIFF"


def diff_tables(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare the columns common to both tables using :func:`diff_records`."""
    if not key_cols:
        raise ValueError("tables can only be compared by a key")
    common_cols = [
        column
        for column in left_df.columns
        if column in right_df.columns and column not in key_cols
    ]

    def to_records(df: DataFrame, is_left: bool) -> DataFrame:
        return df.selectExpr(
            f"{is_left} AS is_left", *record_exprs(df, key_cols, common_cols)
        )

    records_df = to_records(left_df, True).union(to_records(right_df, False))
    return diff_records(records_df, [], f"array({literals(common_cols)})")


def record_exprs(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Build expressions that project any table to the string arrays ``spelled_key`` and ``cells``."""
    return alias_expressions(
        spelled_key=text_array_expr(df, key_cols), cells=text_array_expr(df, columns)
    )


def diff_records(
    records_df: DataFrame, group_cols: Sequence[str], column_names_expr: str
) -> DataFrame:
    """Compare the ``is_left`` records with the right-side records in a single shuffle.

    Records are matched on the exact key first, and the rest many-to-many on the normalized key.
    ``column_names_expr`` is a SQL array of the cells' column names. Returns ``group_cols``, the
    normalized ``row_key`` array, ``diff_type``, ``column_name``, ``left_value`` and ``right_value``.
    """

    def cross_join_expr(left_records: str, right_records: str) -> str:
        pair = struct(old="l.cells", new="r.cells")
        return flat_map(left_records, "l", f"transform({right_records}, r -> {pair})")

    def unmatched_expr(side: str, other_side: str) -> str:
        unmatched = f"filter({side}, row -> NOT array_contains({other_side}.spelled_key, row.spelled_key))"
        return let("rest", unmatched, "IF(size(rest) > 0, rest, array(NULL))")

    agg_exprs = alias_expressions(
        lefts="collect_list(IF(is_left, struct(spelled_key, cells), NULL))",
        rights="collect_list(IF(is_left, NULL, struct(spelled_key, cells)))",
    )
    exact_pairs = cross_join_expr(
        "lefts", "filter(rights, r -> r.spelled_key = l.spelled_key)"
    )
    fallback_pairs = cross_join_expr(
        unmatched_expr("lefts", "rights"), unmatched_expr("rights", "lefts")
    )
    cell_expr = struct(
        column_name="string(name)", left_value="old[i]", right_value="new[i]"
    )
    cells_expr = f"transform({column_names_expr}, (name, i) -> {cell_expr})"
    return (
        records_df.selectExpr(
            "*", f"transform(spelled_key, part -> {fold('part')}) AS row_key"
        )
        .groupBy(*group_cols, "row_key")
        .agg(*map(F.expr, agg_exprs))
        .filter("size(lefts) > 1 OR lefts <> rights")
        .selectExpr("*", f"inline(concat({exact_pairs}, {fallback_pairs}))")
        .selectExpr(
            *group_cols,
            "row_key",
            *alias_expressions(diff_type=diff_type("old", "new")),
            f"inline(filter({cells_expr}, c -> {cells_differ('c.left_value', 'c.right_value')}))",
        )
    )


def diff_type(left_row: str, right_row: str) -> str:
    """Build the diff type expression. Each input must be null exactly when its row is missing."""
    return f"""CASE
        WHEN {left_row} IS NULL THEN '{LEFT_MISSING}'
        WHEN {right_row} IS NULL THEN '{RIGHT_MISSING}'
        ELSE '{CHANGED}' END"""


def cells_differ(left: str, right: str) -> str:
    """Build a predicate for differing cells. Identical cells, the common case, skip normalization."""
    return f"NOT ({left} <=> {right} OR {fold(left)} <=> {fold(right)})"


def text_array_expr(df: DataFrame, columns: Sequence[str]) -> str:
    """Build an array of ``columns`` as strings, formatting timestamps to millisecond precision."""
    return f"CAST(array({', '.join(_texts(df, columns))}) AS array<string>)"


def normalized_key_expr(df: DataFrame, key_cols: Sequence[str]) -> str:
    """Build an array of the key columns as normalized strings. Array comparison is null-safe."""
    return f"array({', '.join(map(fold, _texts(df, key_cols)))})"


def _texts(df: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return [
        (
            format_millis(round_to_millis(identifier(column)))
            if dtypes[column] == "timestamp_ntz"
            else f"string({identifier(column)})"
        )
        for column in columns
    ]
