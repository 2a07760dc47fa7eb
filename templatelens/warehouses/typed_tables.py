"""Adapt typed tables from files or any other Spark source to a ``Warehouse``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from templatelens.functions.sql import (
    identifier,
    literal,
    literals,
    alias_expressions,
    struct,
)
from templatelens.functions.times import from_micros
from templatelens.operators.schemas import build_column_catalog
from templatelens.warehouses.catalogs import Warehouse

_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")
_NULL_TIMESTAMP = "CAST(NULL AS TIMESTAMP_NTZ)"


def get_date_columns(df: DataFrame) -> list[str]:
    """Return the names of the date and timestamp columns."""
    return [column for column, dtype in df.dtypes if dtype in _DATE_TYPES]


def date_cells_expr(df: DataFrame) -> str:
    """Build an expression for a row's date columns as ``(column_name, cell_value)`` structs.

    Time zone-aware timestamps are converted to UTC.
    """
    dtypes = dict(df.dtypes)

    def to_timestamp_ntz(column: str) -> str:
        if dtypes[column] == "timestamp":
            return from_micros(f"unix_micros({identifier(column)})")
        return f"CAST({identifier(column)} AS TIMESTAMP_NTZ)"

    cells = (
        struct(column_name=literal(column), cell_value=to_timestamp_ntz(column))
        for column in get_date_columns(df)
    )
    cell_type = "struct<column_name: string, cell_value: timestamp_ntz>"
    return f"CAST(array({', '.join(cells)}) AS array<{cell_type}>)"


def as_warehouse(tables: Mapping[str, DataFrame], side: str) -> Warehouse:
    """Wrap tables as the ``left`` or ``right`` warehouse of a date reconciliation.

    Table names are ``schema.table`` on the left and ``catalog.schema.table`` on the right. Catalog
    metadata is derived from the DataFrame schemas, and only the date columns are read.
    """
    if side not in ("left", "right"):
        raise ValueError(f"side is left or right, not {side!r}")
    columns = build_column_catalog(tables).selectExpr(
        *_split_table_name("table_name"),
        "column_name",
        "ordinal_position",
        f"IF(data_type IN ({literals(_DATE_TYPES)}), 'date', data_type) AS data_type",
    )
    row_dfs = (
        df.selectExpr(
            *_split_table_name(literal(name)),
            *alias_expressions(date_cells=date_cells_expr(df), text_cells="NULL"),
        )
        for name, df in tables.items()
    )
    table_names = columns.select(
        "table_catalog", "table_schema", "table_name"
    ).distinct()
    build_metadata = _build_left_objects if side == "left" else _build_right_tables
    return Warehouse(
        build_metadata(table_names), columns, reduce(DataFrame.union, row_dfs)
    )


def _split_table_name(name_expr: str) -> list[str]:
    parts = {"table_catalog": -3, "table_schema": -2, "table_name": -1}
    return alias_expressions(
        **{part: f"split_part({name_expr}, '.', {i})" for part, i in parts.items()}
    )


def _build_left_objects(listed: DataFrame) -> DataFrame:
    return listed.selectExpr(
        *alias_expressions(
            object_id="xxhash64(table_schema, table_name)",
            schema_name="table_schema",
            object_name="table_name",
            object_type="'U'",
            type_desc="'USER_TABLE'",
            create_date=_NULL_TIMESTAMP,
            modify_date=_NULL_TIMESTAMP,
        )
    )


def _build_right_tables(listed: DataFrame) -> DataFrame:
    null_columns = alias_expressions(
        row_count="CAST(NULL AS BIGINT)",
        created=_NULL_TIMESTAMP,
        last_altered=_NULL_TIMESTAMP,
    )
    return listed.selectExpr("*", "'BASE TABLE' AS table_type", *null_columns)
