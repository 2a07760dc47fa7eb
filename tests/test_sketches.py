"""Test that sketch estimates stay within error bounds, even on inputs too large for exact results."""

from bisect import bisect_left, bisect_right

import pytest

from templatelens.plans import contents
from templatelens.warehouses import sketches
from tests.models.values import group_by


def approx_count(expected, scale=None):
    return pytest.approx(expected, abs=max(2, 0.05 * (scale or expected)))


def cells_by_column(data):
    columns = "side, table_name, column_name, cell_value, column_value"
    cells = data.stated("stored_dates").select(columns)
    return group_by(cells.fetchall(), lambda cell: cell[:3])


def make_sequential_rows(spark, start, end):
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id)"
    return spark.range(start, end, numPartitions=8).selectExpr(
        "'core' AS table_schema",
        "'big' AS table_name",
        "id AS row_key",
        f"array(named_struct('column_name', 'at', 'cell_value', {timestamp_expr})) AS date_cells",
        "NULL AS text_cells",
    )


def test_column_cardinality(spark, data):
    expected = {
        column_key: (
            len(cells),
            sum(cell[3] is None for cell in cells),
            approx_count(len({cell[4] for cell in cells} - {None})),
        )
        for column_key, cells in cells_by_column(data).items()
    }
    result = contents.approx_column_cardinality(spark, data.path).collect()
    assert {row[:3]: row[3:] for row in result} == expected


def test_date_quantiles_are_input_values_within_rank_tolerance(spark, data):
    values_by_column = {
        column_key: sorted_values
        for column_key, cells in cells_by_column(data).items()
        if (sorted_values := sorted(cell[3] for cell in cells if cell[3]))
    }
    result = contents.approx_date_quantiles(spark, data.path).collect()
    assert sorted(row[:3] for row in result) == sorted(values_by_column)
    for row in result:
        sorted_values = values_by_column[row[:3]]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = range(
                bisect_left(sorted_values, value) + 1,
                bisect_right(sorted_values, value) + 1,
            )
            assert (
                min(abs(rank - quantile * len(sorted_values)) for rank in ranks)
                <= 0.01 * len(sorted_values) + 1
            )


def test_key_overlap(spark, data):
    rows = data.stated("stored_rows").select("table_name, side, row_key").fetchall()
    expected = {}
    for table, table_rows in group_by(rows, lambda row: row[0]).items():
        left_keys, right_keys = (
            [row[2] for row in table_rows if row[1] == side]
            for side in ("left", "right")
        )
        left_distinct, right_distinct = set(left_keys) - {None}, set(right_keys) - {
            None
        }
        union_size = len(left_distinct | right_distinct)
        sizes = [
            len(keys) and approx_count(len(keys), union_size)
            for keys in (left_distinct, right_distinct, left_distinct & right_distinct)
        ]
        expected[table] = (len(left_keys), len(right_keys), *sizes)
    result = contents.approx_key_overlap(spark, data.path).collect()
    assert {row[0]: row[1:] for row in result} == expected


def test_large_table_estimates_are_within_tolerance(spark):
    left_df = make_sequential_rows(spark, 0, 400_000)
    right_df = make_sequential_rows(spark, 300_000, 500_000)
    overlap = sketches.estimate_key_overlap(left_df, right_df).first()
    assert overlap[3:] == tuple(
        approx_count(size, 500_000) for size in (400_000, 200_000, 100_000)
    )
    cardinality_df = sketches.estimate_column_cardinality(left_df, right_df).select(
        "side", "distinct_estimate"
    )
    assert dict(cardinality_df.collect()) == {
        "left": approx_count(400_000),
        "right": approx_count(200_000),
    }
    row = (
        sketches.estimate_date_quantiles(left_df, right_df)
        .filter("side = 'left'")
        .first()
    )
    ranks = [(value - row.min_value).total_seconds() / 400_000 for value in row[-3:]]
    assert ranks == pytest.approx([0.05, 0.5, 0.95], abs=0.01)
