"""Select the date columns used to reconcile matched tables.

Column catalogs compress so well that Spark would broadcast millions of their rows, so joins
against them use a sort-merge join hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import literal, alias_expressions, struct
from templatelens.functions.text import fold, matches, name_order
from templatelens.warehouses.catalogs import (
    LEFT_TABLE_KEY,
    PAIR_KEY,
    RIGHT_TABLE_KEY,
    Catalog,
    Warehouse,
    compare_by_name,
    with_join_keys,
    get_left_user_tables,
    get_right_user_tables,
)

# Date and timestamp types on each side.
LEFT_DATE_TYPES = ("date", "datetime", "datetime2")
RIGHT_DATE_TYPES = ("DATE", "TIMESTAMP_NTZ", "TIMESTAMP_LTZ")

# LIKE patterns for columns that record when a row was loaded, in priority order.
PREFERRED_NAMES = ("load%date%", "modified%date", "create%date%")

_PAIR_COLUMNS = (*PAIR_KEY, "left_schema", "left_row_count", "right_row_count")


def common_date_columns(left_columns: DataFrame, right_columns: DataFrame) -> DataFrame:
    """Return the left date columns that are also date columns in a same-named right table.

    ``priority`` ranks the name by :data:`PREFERRED_NAMES`. ``is_best`` flags the top-ranked
    column per table, breaking ties by highest ordinal position.
    """
    join_keys = ["table_key", "column_key"]
    right_date_columns = with_join_keys(right_columns).filter(
        matches("data_type", *RIGHT_DATE_TYPES)
    )
    priority_cases = " ".join(
        f"WHEN column_key LIKE {literal(pattern)} THEN {rank}"
        for rank, pattern in enumerate(PREFERRED_NAMES, 1)
    )
    row_number_expr = """row_number() OVER (PARTITION BY schema_key, table_key ORDER BY
        priority, ordinal_position DESC, column_key, column_name, table_name, table_schema)"""
    return (
        with_join_keys(left_columns)
        .filter(matches("data_type", *LEFT_DATE_TYPES))
        .join(
            right_date_columns.select(*join_keys).distinct().hint("merge"),
            join_keys,
            "left_semi",
        )
        .selectExpr(
            "*",
            f"CASE {priority_cases} ELSE {len(PREFERRED_NAMES) + 1} END AS priority",
        )
        .selectExpr(
            "table_schema",
            "table_name",
            "column_name",
            "data_type",
            "ordinal_position",
            "priority",
            f"{row_number_expr} = 1 AS is_best",
        )
    )


def date_column_pairs(left: Warehouse, right: Catalog) -> DataFrame:
    """Return the common date columns of each matched table pair that has a left row count."""
    common_columns = with_join_keys(common_date_columns(left.columns, right.columns))
    return (
        _get_counted_pairs(left, right)
        .join(common_columns.drop("table_name").hint("merge"), LEFT_TABLE_KEY)
        .select(*_PAIR_COLUMNS, "column_name", "data_type", "is_best")
    )


def build_date_column_report(left: Warehouse, right: Catalog) -> DataFrame:
    """Report the selected and candidate date columns of each matched pair with a left row count."""
    is_date = matches("data_type", *LEFT_DATE_TYPES)
    common_aggs = alias_expressions(
        best_date_column="max(IF(is_best, column_name, NULL))",
        common_count="count(*)",
        common_columns=_typed_column_list("true"),
    )
    table_aggs = alias_expressions(
        date_count=f"count_if({is_date})",
        all_count="count(*)",
        date_columns=_typed_column_list(is_date),
        all_columns=_typed_column_list("true"),
    )
    common_by_table = with_join_keys(
        common_date_columns(left.columns, right.columns)
    ).groupBy(*LEFT_TABLE_KEY)
    columns_by_table = with_join_keys(left.columns).groupBy(*LEFT_TABLE_KEY)
    return (
        _get_counted_pairs(left, right)
        .join(common_by_table.agg(*map(F.expr, common_aggs)), LEFT_TABLE_KEY, "left")
        .join(columns_by_table.agg(*map(F.expr, table_aggs)), LEFT_TABLE_KEY, "left")
        .select(
            *_PAIR_COLUMNS,
            "best_date_column",
            "common_count",
            "date_count",
            "all_count",
            "common_columns",
            "date_columns",
            "all_columns",
        )
    )


def profile_targets(left: Catalog, right: Catalog) -> DataFrame:
    """Return each side's distinct columns from :func:`date_column_pairs`, with normalized names.

    The output is ``(side, table_catalog, table_schema, table_name, column_name, is_best)``. The
    pairs are never materialized: a name in m left and n right schemas yields m + n rows, not m * n.
    """
    right_tables = (
        get_right_user_tables(right.tables).select(*RIGHT_TABLE_KEY).distinct()
    )
    counted_tables = get_left_user_tables(left.tables).filter("is_counted")
    candidate_columns = with_join_keys(
        common_date_columns(left.columns, right.columns)
    ).join(counted_tables, LEFT_TABLE_KEY, "left_semi")
    is_best = F.max("is_best").alias("is_best")
    left_targets = (
        candidate_columns.groupBy(*LEFT_TABLE_KEY, "column_key")
        .agg(is_best)
        .join(right_tables, "table_key", "left_semi")
        .selectExpr("*", "'left' AS side")
    )
    right_targets = (
        candidate_columns.groupBy("table_key", "column_key")
        .agg(is_best)
        .join(right_tables, "table_key")
        .selectExpr("*", "'right' AS side")
    )
    return left_targets.unionByName(right_targets, allowMissingColumns=True).selectExpr(
        "side",
        "catalog_key AS table_catalog",
        "schema_key AS table_schema",
        "table_key AS table_name",
        "column_key AS column_name",
        "is_best",
    )


def _get_counted_pairs(left: Warehouse, right: Catalog) -> DataFrame:
    return (
        compare_by_name(left, right)
        .filter("left_row_count IS NOT NULL")
        .selectExpr(
            *_PAIR_COLUMNS,
            *alias_expressions(
                schema_key=fold("left_schema"), table_key=fold("table_name")
            ),
        )
    )


def _typed_column_list(condition: str) -> str:
    entry = struct(
        name=name_order("column_name"),
        type=name_order("data_type"),
        text="concat(column_name, ' ', data_type)",
    )
    entries = f"collect_list(IF({condition}, {entry}, NULL))"
    return (
        f"IF(size({entries}) > 0, array_join(sort_array({entries}).text, ', '), NULL)"
    )
