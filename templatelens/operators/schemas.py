"""Build a column catalog from DataFrame schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

_CATALOG_SCHEMA = """table_name string, column_name string, ordinal_position int, data_type string,
    allows_null boolean, key_position int"""


def build_column_catalog(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one row per column of ``tables``.

    Positions are 1-based, and ``key_position`` is null for non-key columns.
    """
    if not tables:
        raise ValueError("there are no tables to describe")
    rows = []
    for table_name, df in tables.items():
        key_positions = {
            column: i for i, column in enumerate((keys or {}).get(table_name, ()), 1)
        }
        rows += [
            (
                table_name,
                field.name,
                i,
                field.dataType.simpleString(),
                field.nullable,
                key_positions.get(field.name),
            )
            for i, field in enumerate(df.schema, 1)
        ]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        rows, _CATALOG_SCHEMA
    )
