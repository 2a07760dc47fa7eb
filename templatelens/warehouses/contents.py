"""Compare the data of same-named tables in both warehouses by row key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import let, alias_expressions, struct, unpack
from templatelens.functions.text import fold, name_list
from templatelens.functions.times import format_millis, round_to_millis
from templatelens.operators import diff
from templatelens.operators.joins import Lookup
from templatelens.operators.unique_columns import find_minimal_keys
from templatelens.warehouses.rows import union_sides, collect_column_names, folded_cells


def find_key_violations(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Find null or duplicate keys within each table of either warehouse."""
    group_keys = ["side", "table_catalog", "table_schema", "table_name", "row_key"]
    agg_exprs = alias_expressions(
        row_count="count(*)", first_row_id="min(row_id)", last_row_id="max(row_id)"
    )
    return (
        union_sides(left_rows, right_rows)
        .groupBy(*group_keys)
        .agg(*map(F.expr, agg_exprs))
        .filter("row_key IS NULL OR row_count > 1")
        .selectExpr(
            *group_keys,
            "IF(row_key IS NULL, 'null_key', 'duplicate_key') AS violation",
            "row_count",
            "first_row_id",
            "last_row_id",
        )
    )


def discover_keys(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Find the candidate keys of every table on either side.

    A candidate key is a minimal set of columns that uniquely identifies the distinct rows.
    Values are normalized before comparison, and the declared key is excluded from the columns.
    """
    table = F.struct("side", "table_catalog", "table_schema", "table_name")
    rows = union_sides(left_rows, right_rows).withColumn("table", table)
    cells = rows.selectExpr("table", unpack(struct(cells=folded_cells())))
    return find_minimal_keys(cells, collect_column_names(rows, ["table"])).selectExpr(
        "table.*",
        "array_join(key, ', ') AS key_columns",
        "size(key) AS key_size",
        "row_count",
        "distinct_rows",
    )


def find_row_differences(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Return the cells that differ between each key's latest rows, in columns both sides have."""
    rows = union_sides(left_rows, right_rows)
    shared_columns = Lookup(
        _find_shared_columns(count_row_layouts(rows)), ["table_name", "column_name"]
    )
    if shared_columns.is_broadcast:
        # A broadcast semi join cheaply drops tables found on only one side before the shuffle.
        table_names = shared_columns.entries.select("table_name").distinct()
        rows = rows.join(F.broadcast(table_names), "table_name", "left_semi")
    return find_differing_cells(rows, shared_columns)


def find_differing_cells(rows: DataFrame, shared_columns: Lookup) -> DataFrame:
    """Compute :func:`find_row_differences` on unioned rows, restricted to ``shared_columns``."""
    cells = _compare_by_key(rows).selectExpr(
        "table_name", "row_key", "diff_type", "inline(cells)"
    )
    return shared_columns.join(cells, "left_semi", spread_by="row_key").select(
        "table_name", "row_key", "column_name", "diff_type", "left_value", "right_value"
    )


def summarize_differences(
    left_rows: DataFrame, right_rows: DataFrame, layouts: DataFrame | None = None
) -> DataFrame:
    """Count the left-only, right-only, changed and equal keys of each table that differs.

    Keys are pre-aggregated by their set of differing columns, leaving only a few rows per table
    to join with its shared columns. Pass stored :func:`count_row_layouts` output as ``layouts``
    to avoid an extra scan of both sides.
    """
    rows = union_sides(left_rows, right_rows)
    is_on_both_sides = f"diff_type = '{diff.CHANGED}'"
    diff_patterns = (
        _compare_by_key(rows)
        .selectExpr(
            "*", f"IF({is_on_both_sides}, cells.column_name, NULL) AS differing"
        )
        .groupBy("table_name", "diff_type", "differing")
        .agg(F.count("*").alias("keys"))
    )
    shared_columns = (
        _find_shared_columns(count_row_layouts(rows) if layouts is None else layouts)
        .groupBy("table_name")
        .agg(F.collect_list("column_name").alias("shared"))
    )
    agg_exprs = alias_expressions(
        left_only_keys=f"sum(IF(diff_type = '{diff.RIGHT_MISSING}', keys, 0))",
        right_only_keys=f"sum(IF(diff_type = '{diff.LEFT_MISSING}', keys, 0))",
        changed_keys="sum(IF(position = 0, keys, 0))",
        equal_keys=f"sum(IF({is_on_both_sides} AND changed IS NULL, keys, 0))",
        changed_columns=name_list("changed", distinct=True),
    )
    changed_columns_expr = (
        "posexplode_outer(array_intersect(differing, shared)) AS (position, changed)"
    )
    return (
        Lookup(shared_columns, ["table_name"])
        .join(diff_patterns, "left", spread_by="differing")
        .selectExpr("*", changed_columns_expr)
        .groupBy("table_name")
        .agg(*map(F.expr, agg_exprs))
        .filter(
            "changed_keys + equal_keys > 0 OR least(left_only_keys, right_only_keys) > 0"
        )
        .filter("left_only_keys + right_only_keys + changed_keys > 0")
    )


def count_row_layouts(rows: DataFrame) -> DataFrame:
    """Count rows by side, table and layout (the column names in ``dates`` and ``texts``).

    Only the cells' column names are read, and each table has few distinct layouts.
    """
    layout_exprs = alias_expressions(
        dates="date_cells.column_name", texts="text_cells.column_name"
    )
    return rows.groupBy(
        "side", "table_schema", "table_name", *map(F.expr, layout_exprs)
    ).count()


def _find_shared_columns(layouts: DataFrame) -> DataFrame:
    """Return the columns that each table has on both sides."""
    return (
        layouts.selectExpr("*", f"explode({_concat_arrays('dates', 'texts')}) AS name")
        .filter("name IS NOT NULL")
        .groupBy("table_name", F.expr(fold("name")).alias("column_name"))
        .agg(F.expr("any(side = 'left') AND any(side = 'right') AS is_shared"))
        .filter("is_shared")
        .drop("is_shared")
    )


def _compare_by_key(rows: DataFrame) -> DataFrame:
    """Return one row per table and key, with its ``diff_type`` and array of differing ``cells``.

    One aggregation selects the latest row from both sides in a single shuffle, and map-side
    partial aggregation reduces duplicate or null keys beforehand. Timestamps are formatted as
    strings only if they differ.
    """

    def latest_row_expr(side: str) -> str:
        return f"max_by(struct(names, times, texts), IF(side = '{side}', row_id, NULL))"

    def first_value_expr(row: str) -> str:
        value = struct(
            time=f"get({row}.times, at)",
            text=f"get({row}.texts, at - size({row}.times))",
        )
        return let("at", f"int(array_position({row}.names, name)) - 1", value)

    def format_value(value: str) -> str:
        return (
            f"coalesce({value}.text, {format_millis(round_to_millis(f'{value}.time'))})"
        )

    array_exprs = alias_expressions(
        names=f"transform({_concat_arrays('date_cells.column_name', 'text_cells.column_name')},"
        f" name -> {fold('name')})",
        times="coalesce(date_cells.cell_value, array())",
        texts="text_cells.cell_value",
    )
    pair = struct(
        name="name", one=first_value_expr("old"), other=first_value_expr("new")
    )
    pairs = f"transform(array_distinct({_concat_arrays('old.names', 'new.names')}), name -> {pair})"
    cell = struct(
        column_name="p.name",
        left_value=format_value("p.one"),
        right_value=format_value("p.other"),
    )
    cells = f"transform(filter({pairs}, p -> p.one <> p.other), p -> {cell})"
    differing_cells = f"""IF(old = new,
        array(), filter({cells}, c -> {diff.cells_differ("c.left_value", "c.right_value")}))"""
    return (
        rows.selectExpr("*", *array_exprs)
        .groupBy("table_name", "row_key")
        .agg(
            *map(
                F.expr,
                alias_expressions(
                    old=latest_row_expr("left"), new=latest_row_expr("right")
                ),
            )
        )
        .selectExpr(
            "table_name",
            "row_key",
            unpack(
                struct(diff_type=diff.diff_type("old", "new"), cells=differing_cells)
            ),
        )
    )


def _concat_arrays(first: str, second: str) -> str:
    """Build an expression that concatenates two arrays, treating null as empty."""
    return f"concat(coalesce({first}, array()), coalesce({second}, array()))"
