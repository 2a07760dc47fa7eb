"""Window operations over ordered groups: lag/lead, row positions and consecutive runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions

BLOCK_SIZE = 4096


def with_sequence_neighbours(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value_cols: Sequence[str] = (),
    count_condition: str = "true",
) -> DataFrame:
    """Add lag, lead and position columns per group, sorted by the unique integer column ``order``.

    ``previous`` and ``next`` are structs of the adjacent rows' ``order`` and ``value_cols``.
    ``position`` is the running count of rows matching ``count_condition``, up to and including the
    current row, and ``group_size`` is their total count.

    A plain window would sort each group in one task. Instead, groups are split into blocks of
    :data:`BLOCK_SIZE` consecutive ``order`` values that are sorted independently, and the
    group-wide window sees only one summary row per block. ``df`` is read twice, and the ``group``
    columns must not contain nulls.
    """
    partition_keys = ", ".join(group)
    block_window = f"OVER (PARTITION BY {partition_keys}, _block ORDER BY {order})"
    group_window = f"OVER (PARTITION BY {partition_keys} ORDER BY _block)"
    blocked_df = df.selectExpr(
        "*",
        *alias_expressions(
            _block=f"{order} DIV {BLOCK_SIZE}",
            _item=f"struct({', '.join([order, *value_cols])})",
            _weight=f"IF({count_condition}, 1, 0)",
        ),
    )
    agg_exprs = alias_expressions(
        first=f"min_by(_item, {order})",
        last=f"max_by(_item, {order})",
        n="sum(_weight)",
    )
    boundaries_df = (
        blocked_df.groupBy(*group, "_block")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *group,
            "_block",
            *alias_expressions(
                _before=f"lag(last) {group_window}",
                _after=f"lead(first) {group_window}",
                _offset=f"sum(n) {group_window} - n",
                group_size=f"sum(n) OVER (PARTITION BY {partition_keys})",
            ),
        )
    )
    return blocked_df.join(boundaries_df, [*group, "_block"]).selectExpr(
        *df.columns,
        *alias_expressions(
            previous=f"coalesce(lag(_item) {block_window}, _before)",
            next=f"coalesce(lead(_item) {block_window}, _after)",
            position=f"_offset + sum(_weight) {block_window}",
        ),
        "group_size",
    )


def with_consecutive_day_run(
    days: DataFrame, group: Sequence[str], day: str
) -> DataFrame:
    """Add ``run``, an id for each streak of consecutive days in a group (gaps and islands).

    ``days`` has one row per group and day, so the date range bounds the window partition size.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group)} ORDER BY {day})"
    )
    return days.selectExpr("*", f"unix_date({day}) - {row_number_expr} AS run")
