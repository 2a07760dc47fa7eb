"""Key uniqueness checks, needed because Parquet tables have no primary key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import identifier, alias_expressions
from templatelens.functions.text import fold


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``key_cols`` with their number of ``occurrences``.

    Strings are compared and reported in normalized form, and the comparison is null-safe.
    """
    return (
        df.groupBy(
            *map(F.expr, alias_expressions(**key_comparison_exprs(df, key_cols)))
        )
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


def key_comparison_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to the expression used to compare it as part of a key."""
    dtypes = dict(df.dtypes)
    return {
        c: fold(identifier(c)) if dtypes[c] == "string" else identifier(c)
        for c in columns
    }
