"""Row comparison avoids broadcasting large column lists through the driver."""

import re

import pytest

from templatelens.operators import joins
from templatelens.plans.contents import warehouse_row_diff
from tests.builders import make_warehouse_row, write_tables
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_broadcasts_shared_columns_only_within_limit(
    spark, tmp_path, monkeypatch, capsys, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    left = [
        make_warehouse_row(1, "t", 1, texts=[("a", "x"), ("b", "y"), ("gone", "z")])
    ]
    right = [
        make_warehouse_row(1, "T", 1, texts=[("A", "x"), ("B", "w")]),
        make_warehouse_row(2, "new", 1),
    ]
    diff_df = warehouse_row_diff(
        spark, write_tables(tmp_path, left_rows=left, right_rows=right)
    )
    assert_same_rows(diff_df, [("t", 1, "b", "COL_DIFF", "y", "w")])
    diff_df.explain()
    plan = capsys.readouterr().out
    assert ("Broadcast" in plan) == bool(limit)
    # The table filter is deduplicated to one row per table name rather than one per column.
    assert bool(re.search(r"HashAggregate\(keys=\[table_name#\d+\],", plan)) == bool(
        limit
    )
