"""Build and compare the table and column inventories of both warehouses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import literal, alias_expressions
from templatelens.functions.text import fold, matches, name_list

# Values of the ``missing`` column for an entry absent from the left or right warehouse.
MISSING_LEFT = "SQL"
MISSING_RIGHT = "SF"

# The left schema whose tables are listed but excluded from row counts and reconciliation.
UNCOUNTED_SCHEMA = "dbo"
LEFT_SYSTEM_SCHEMAS = ("INFORMATION_SCHEMA", "sys")
RIGHT_SYSTEM_SCHEMAS = ("INFORMATION_SCHEMA",)
LEFT_COLLATION = "SQL_Latin1_General_CP1_CI_AS"

# The normalized key columns that identify a table on each side; see :func:`with_join_keys`.
LEFT_TABLE_KEY = ["schema_key", "table_key"]
RIGHT_TABLE_KEY = ["catalog_key", "schema_key", "table_key"]

PAIR_KEY = ("right_catalog", "right_schema", "table_name", "left_object_id")

_CHARACTER_TYPES = ("char", "varchar", "nchar", "nvarchar")
_BINARY_TYPES = ("binary", "varbinary")
_FRACTIONAL_TIME_TYPES = ("datetime2", "time", "datetimeoffset")
_DECIMAL_TYPES = ("numeric", "decimal")

_COMPARED_ATTRIBUTES = (
    "type",
    "row_count",
    "column_count",
    "column_list",
    "created",
    "altered",
)


@dataclass(frozen=True)
class Catalog:
    """A warehouse's table and column metadata. On the left, ``tables`` lists all object types."""

    tables: DataFrame
    columns: DataFrame


@dataclass(frozen=True)
class Warehouse(Catalog):
    """A catalog together with the rows of all its tables."""

    rows: DataFrame


def with_join_keys(df: DataFrame) -> DataFrame:
    """Add a normalized key for each identifier column in ``df``, for joining and grouping."""
    key_by_column = {
        "table_catalog": "catalog_key",
        "table_schema": "schema_key",
        "schema_name": "schema_key",
        "table_name": "table_key",
        "object_name": "table_key",
        "column_name": "column_key",
    }
    existing_columns = set(df.columns)
    key_exprs = {
        key: fold(name)
        for name, key in key_by_column.items()
        if name in existing_columns
    }
    return df.selectExpr("*", *alias_expressions(**key_exprs))


def get_tables_and_views(objects: DataFrame) -> DataFrame:
    """Return left tables and views with join keys; ``is_counted`` flags those to reconcile."""
    is_excluded = matches("schema_name", UNCOUNTED_SCHEMA)
    return (
        with_join_keys(objects)
        .withColumns(
            {column: F.trim(column) for column in ("object_type", "type_desc")}
        )
        .filter(matches("object_type", "U", "V"))
        .selectExpr(
            "*", f"{matches('object_type', 'U')} AND NOT {is_excluded} AS is_counted"
        )
    )


def list_tables(
    objects: DataFrame, rows: DataFrame, count_expr: str = "count(*)"
) -> DataFrame:
    """List the left tables and views, with exact row counts for those flagged ``is_counted``.

    If ``rows`` is pre-aggregated, pass a ``count_expr`` that sums the partial counts.
    """
    return _with_row_counts(get_tables_and_views(objects), rows, count_expr).select(
        "object_id",
        "schema_name",
        "object_name",
        "object_type",
        "type_desc",
        "row_count",
        "create_date",
        "modify_date",
    )


def build_table_inventory(left: Catalog, right: Catalog) -> DataFrame:
    """List the tables in all databases of both warehouses, with their columns and sizes."""
    left_tables = _with_column_lists(
        get_tables_and_views(left.tables), left.columns, LEFT_TABLE_KEY
    )
    right_tables = _with_column_lists(
        with_join_keys(right.tables), right.columns, RIGHT_TABLE_KEY
    )
    return right_tables.selectExpr(
        "'right' AS side",
        "table_catalog",
        "table_schema",
        "table_name",
        "column_count",
        "column_list",
        "CAST(CAST(size_bytes AS DECIMAL(19, 0)) / 1048576L AS DECIMAL(20, 3)) AS size_mb",
    ).unionByName(
        left_tables.selectExpr(
            "'left' AS side",
            "schema_name AS table_schema",
            "object_name AS table_name",
            "column_count",
            "column_list",
        ),
        allowMissingColumns=True,
    )


def column_definitions(
    columns: DataFrame, default_collation: str = LEFT_COLLATION
) -> DataFrame:
    """Format each left column's data type as DDL, such as ``decimal(18, 2)``."""
    length = (
        "IF(character_maximum_length = -1, 'MAX', string(character_maximum_length))"
    )
    base_type = (
        f"IF({matches('data_type', 'timestamp')}, 'rowversion', {fold('data_type')})"
    )
    type_args = f"""CASE
        WHEN {matches("data_type", *_CHARACTER_TYPES, *_BINARY_TYPES)}
            THEN concat_ws('', '(', {length}, ')')
        WHEN {matches("data_type", *_FRACTIONAL_TIME_TYPES)}
            THEN concat_ws('', '(', datetime_precision, ')')
        WHEN {matches("data_type", *_DECIMAL_TYPES)}
            THEN concat_ws('', '(', numeric_precision, ', ', numeric_scale, ')')
        END"""
    collation = f"""CASE
        WHEN {matches("data_type", *_CHARACTER_TYPES)}
            AND NOT {matches("collation_name", default_collation)}
        THEN concat(' COLLATE ', collation_name) END"""
    return columns.selectExpr(
        "table_schema",
        "table_name",
        "column_name",
        "ordinal_position",
        *alias_expressions(
            definition=f"concat_ws('', {base_type}, {type_args}, {collation})",
            allows_null=f"({matches('is_nullable', 'YES')}) IS TRUE",
        ),
    )


def compare_by_schema(left: Warehouse, right: Catalog) -> DataFrame:
    """Every right table beside the left table of the same schema and name, if there is one."""
    comparison = _compare_tables(
        left,
        right,
        get_tables_and_views(left.tables),
        with_join_keys(right.tables),
        LEFT_TABLE_KEY,
    )
    return comparison.drop("left_schema")


def compare_by_name(left: Warehouse, right: Catalog) -> DataFrame:
    """Compare each right table with every left table of the same name, excluding system schemas.

    The migration moved tables between schemas, so downstream steps rely on this match.
    """
    return _compare_tables(
        left,
        right,
        get_left_user_tables(left.tables),
        get_right_user_tables(right.tables),
        ["table_key"],
    )


def find_unmigrated_tables(left: Warehouse, right_tables: DataFrame) -> DataFrame:
    """Return the left tables and views with no name match, which :func:`compare_by_name` omits."""
    migrated = get_right_user_tables(right_tables).select("table_key").distinct()
    unmigrated = get_left_user_tables(left.tables).join(
        migrated, "table_key", "left_anti"
    )
    return _with_row_counts(unmigrated, left.rows).select(
        "object_id",
        "schema_name",
        "object_name",
        "type_desc",
        "row_count",
        "modify_date",
    )


def get_left_user_tables(objects: DataFrame) -> DataFrame:
    """Return the result of :func:`get_tables_and_views`, excluding system schemas."""
    return get_tables_and_views(objects).filter(
        f"NOT {matches('schema_name', *LEFT_SYSTEM_SCHEMAS)}"
    )


def get_right_user_tables(tables: DataFrame) -> DataFrame:
    """Return the right tables with join keys, excluding system schemas."""
    return with_join_keys(tables).filter(
        f"NOT {matches('table_schema', *RIGHT_SYSTEM_SCHEMAS)}"
    )


def list_known_tables(left_objects: DataFrame, right_tables: DataFrame) -> DataFrame:
    """The ``side`` and the folded schema and name of every table and view of both warehouses."""
    name_exprs = ("schema_key AS table_schema", "table_key AS table_name")
    left_tables = get_tables_and_views(left_objects).selectExpr(
        "'left' AS side", *name_exprs
    )
    return left_tables.union(
        with_join_keys(right_tables).selectExpr("'right' AS side", *name_exprs)
    )


def find_matched_names(left_objects: DataFrame, right_tables: DataFrame) -> DataFrame:
    """Return the normalized table names that :func:`compare_by_name` finds on both sides."""
    left_names = (
        get_left_user_tables(left_objects)
        .selectExpr("table_key AS table_name")
        .distinct()
    )
    right_names = (
        get_right_user_tables(right_tables)
        .selectExpr("table_key AS table_name")
        .distinct()
    )
    return left_names.join(right_names, "table_name", "left_semi")


def _with_row_counts(
    tables: DataFrame, rows: DataFrame, count_expr: str = "count(*)"
) -> DataFrame:
    counts = (
        with_join_keys(rows)
        .groupBy(*LEFT_TABLE_KEY)
        .agg(F.expr(count_expr).alias("stored_rows"))
    )
    return tables.join(counts, LEFT_TABLE_KEY, "left").selectExpr(
        "*", "IF(is_counted, coalesce(stored_rows, 0), NULL) AS row_count"
    )


def _with_column_lists(
    tables: DataFrame, columns: DataFrame, join_keys: list[str]
) -> DataFrame:
    agg_exprs = alias_expressions(
        column_count="count(*)", column_list=name_list("column_name")
    )
    return tables.join(
        with_join_keys(columns).groupBy(*join_keys).agg(*map(F.expr, agg_exprs)),
        join_keys,
        "left",
    )


def _compare_tables(
    left: Warehouse,
    right: Catalog,
    left_tables: DataFrame,
    right_tables: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    left_with_counts = _with_row_counts(left_tables, left.rows)
    left_side = _with_column_lists(
        left_with_counts, left.columns, LEFT_TABLE_KEY
    ).selectExpr(
        *join_keys,
        *alias_expressions(
            left_object_id="object_id",
            left_schema="schema_name",
            left_type="type_desc",
            left_row_count="row_count",
            left_column_count="column_count",
            left_column_list="column_list",
            left_created="create_date",
            left_altered="modify_date",
        ),
    )
    right_side = _with_column_lists(
        right_tables, right.columns, RIGHT_TABLE_KEY
    ).selectExpr(
        *join_keys,
        "table_name",
        *alias_expressions(
            right_catalog="table_catalog",
            right_schema="table_schema",
            right_type="table_type",
            right_row_count="row_count",
            right_column_count="column_count",
            right_column_list="column_list",
            right_created="created",
            right_altered="last_altered",
        ),
    )
    return right_side.join(left_side, join_keys, "left").selectExpr(
        *PAIR_KEY,
        "left_schema",
        f"IF(left_object_id IS NULL, {literal(MISSING_LEFT)}, NULL) AS missing",
        *(
            f"{side}_{attribute}"
            for attribute in _COMPARED_ATTRIBUTES
            for side in ("left", "right")
        ),
    )
