"""Infer the narrowest type that fits all values of each string column, without sampling.

A column summary holds the set of types compatible with every value, plus a few maxima. Summaries
merge by intersection and maximum, so one aggregation covers all columns of a table of any size and
width, and each task shuffles only one small row per column.

A type is compatible with a string only if the cast is lossless: ``007`` and `` 7`` remain strings,
and floating-point types are never inferred.
"""

from collections.abc import Sequence
from enum import IntFlag
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import identifier, literal, alias_expressions

MAX_PRECISION = 38

_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


class _TypeFlags(IntFlag):
    """Bitmask of candidate types, narrowest first. String fits any value, so it is omitted."""

    INT = 1
    BIGINT = 2
    DECIMAL = 4
    DATE = 8
    TIMESTAMP_NTZ = 16


class ColumnSummary(NamedTuple):
    """Statistics used to infer a column's type. The defaults describe an empty column."""

    types: int = int(~_TypeFlags(0))
    whole_digits: int = 0
    scale: int = 0
    max_length: int = 0
    n_values: int = 0
    n_nulls: int = 0

    def merge(self, other: "ColumnSummary") -> "ColumnSummary":
        """Combine two summaries. The result does not depend on merge order."""
        return ColumnSummary(
            self.types & other.types,
            max(self.whole_digits, other.whole_digits),
            max(self.scale, other.scale),
            max(self.max_length, other.max_length),
            self.n_values + other.n_values,
            self.n_nulls + other.n_nulls,
        )

    @property
    def narrowest(self) -> str:
        """The narrowest type that fits all non-null values, or ``string`` if there are none."""
        for type_flag in _TypeFlags(self.types if self.n_values else 0):
            if type_flag != _TypeFlags.DECIMAL:
                return type_flag.name.lower()
            if self.whole_digits + self.scale <= MAX_PRECISION:
                return f"decimal({self.whole_digits + self.scale},{self.scale})"
        return "string"


class ColumnType(NamedTuple):
    """A column's inferred type, maximum length in code points, and whether it contains nulls."""

    column_name: str
    column_no: int
    inferred_type: str
    max_length: int
    allows_null: bool


def infer_types(df: DataFrame) -> list[ColumnType]:
    """Infer each string column's narrowest type from its non-null values; ``string`` if it has none.

    The candidates, in order, are ``int``, ``bigint``, ``decimal(p,s)`` of up to 38 digits, ``date``,
    ``timestamp_ntz`` and ``string``. Numbers are ASCII digits without redundant leading zeros, with
    an optional minus sign and fractional part. Dates and timestamps must be valid and formatted as
    ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss.SSS``; a column with both is a ``timestamp_ntz``.
    """
    return [
        ColumnType(
            name, column_no, summary.narrowest, summary.max_length, summary.n_nulls > 0
        )
        for column_no, (name, summary) in enumerate(summarize_columns(df).items(), 1)
    ]


def summarize_columns(df: DataFrame) -> dict[str, ColumnSummary]:
    """Return a summary of each column, keyed by name and in schema order."""
    integer_digits_expr = (
        "length(substring_index(value, '.', 1)) - int(startswith(value, '-'))"
    )
    agg_exprs = alias_expressions(
        types=f"bit_and({_compatible_types_expr('value')})",
        whole_digits=f"max({integer_digits_expr})",
        scale="max(length(split_part(value, '.', 2)))",
        max_length="max(length(value))",
        n_values="count(value)",
        n_nulls="count_if(value IS NULL)",
    )
    summaries_df = _cells(df).groupBy("column_no").agg(*map(F.expr, agg_exprs))
    column_stats = {
        column_no: stats
        for column_no, *stats in summaries_df.fillna(
            ColumnSummary()._asdict()
        ).collect()
    }
    return {
        name: ColumnSummary(*column_stats.get(column_no, ()))
        for column_no, name in enumerate(df.columns, 1)
    }


def cast_columns(df: DataFrame, column_types: Sequence[ColumnType]) -> DataFrame:
    """Cast every column to its inferred type."""
    cast_exprs = {
        name: f"CAST({identifier(name)} AS {data_type})"
        for name, _, data_type, *_ in column_types
    }
    return df.selectExpr(*alias_expressions(**cast_exprs))


def count_values(df: DataFrame) -> DataFrame:
    """Compute exact ``row_count``, ``null_count`` and non-null ``distinct_count`` per ``column_no``.

    An empty table produces no rows. Cells are hash-partitioned by value, not by column alone.
    """
    agg_exprs = alias_expressions(
        row_count="sum(count)",
        null_count="sum(IF(value IS NULL, count, 0))",
        distinct_count="count(value)",
    )
    value_counts_df = _cells(df).groupBy("column_no", "value").count()
    return value_counts_df.groupBy("column_no").agg(*map(F.expr, agg_exprs))


def _cells(df: DataFrame) -> DataFrame:
    value_exprs = ", ".join(f"string({identifier(column)})" for column in df.columns)
    cells_df = df.selectExpr(f"posexplode(array({value_exprs})) AS (position, value)")
    return cells_df.selectExpr("position + 1 AS column_no", "value")


def _compatible_types_expr(value_expr: str) -> str:
    def matches(pattern: str) -> str:
        return f"{value_expr} RLIKE {literal(rf'\A{pattern}\z')}"

    def flags_if_castable(type_flag: _TypeFlags, extra_flags: int = 0) -> str:
        return f"IF(try_cast({value_expr} AS {type_flag.name}) IS NULL, 0, {type_flag | extra_flags})"

    return f"""CASE
        WHEN {matches(_INTEGER_PATTERN)}
            THEN {flags_if_castable(_TypeFlags.INT)} | {flags_if_castable(_TypeFlags.BIGINT)} | {_TypeFlags.DECIMAL}
        WHEN {matches(rf"{_INTEGER_PATTERN}\.[0-9]++")} THEN {_TypeFlags.DECIMAL}
        WHEN {matches(_DATE_PATTERN)} THEN {flags_if_castable(_TypeFlags.DATE, _TypeFlags.TIMESTAMP_NTZ)}
        WHEN {matches(f"{_DATE_PATTERN} {_TIME_PATTERN}")} THEN {flags_if_castable(_TypeFlags.TIMESTAMP_NTZ)}
        WHEN {value_expr} IS NOT NULL THEN 0 END"""
