"""Range digests identify exactly which key ranges, and cells within them, differ between sides."""

from datetime import datetime

import pytest

from templatelens.operators import joins
from templatelens.plans._inputs import tables
from templatelens.plans.contents import compare_stored_digests
from templatelens.warehouses import range_digests
from templatelens.warehouses.range_digests import (
    RANGE_WIDTHS,
    compute_range_digests,
    layout,
    find_shared_layout,
)
from tests.builders import make_warehouse_row, write_tables
from tests.comparing import JOBS, assert_same_rows
from tests.models import stored_rows

TIME = datetime(2024, 3, 10, 2, 30, 0, 600)


def make_text_row(row_id, table, key, **cells):
    return make_warehouse_row(row_id, table, key, texts=list(cells.items()))


LEFT = [
    make_text_row(1, "same", 1, a="stale"),
    make_text_row(2, "same", 1, a="x ", b=None, only_left="1"),
    make_warehouse_row(3, "same", None, dates=[("b", TIME)]),
    make_text_row(4, "across keys", 1, a="x"),
    make_text_row(5, "across keys", 2, a="y"),
    make_text_row(6, "across columns", -1, a="x", b="y"),
    make_text_row(7, "no columns", -(2**63)),
    make_text_row(8, "no columns", 25),
    make_text_row(9, "left alone", 1, a="x"),
]
RIGHT = [
    make_text_row(1, "SAME", None, B="2024-03-10 02:30:00.001"),
    make_text_row(2, "SAME", 1, A="X"),
    make_text_row(3, "ACROSS KEYS", 1, a="y"),
    make_text_row(4, "ACROSS KEYS", 2, a="x"),
    make_text_row(5, "ACROSS COLUMNS", -1, a="y", b="x"),
    make_text_row(6, "NO COLUMNS", None),
    make_text_row(7, "NO COLUMNS", 25, z="1"),
]


def test_differing_ranges_and_cells_match_full_comparison(spark, data):
    ranges = JOBS["compare_range_digests"](spark, data.path)
    expected = stored_rows.differing_ranges(
        data.rows("left_rows"), data.rows("right_rows"), RANGE_WIDTHS
    )
    assert_same_rows(ranges.drop("left_digest", "right_digest"), expected)
    assert ranges.filter("left_keys = 0 <> isnull(left_digest)").isEmpty()
    dfs = tables(spark, data.path, "left_rows", "right_rows")
    diff_df = range_digests.find_differences_in_ranges(
        ranges, find_shared_layout(*map(layout, dfs)), *dfs
    )
    assert_same_rows(diff_df, data.stated("warehouse_row_diff").fetchall())


def test_stored_digests_detect_swaps_and_are_overwritten_on_rerun(
    spark, tmp_path, store
):
    folder = write_tables(tmp_path / "differing", left_rows=LEFT, right_rows=RIGHT)
    JOBS["compare_range_digests"](spark, folder, store.folder, widths=(8, 64))
    assert_same_rows(
        compare_stored_digests(spark, store.folder).drop("left_digest", "right_digest"),
        [
            (table, width, range_no, *counts)
            for width in (8, 64)
            for table, range_no, *counts in [
                ("across keys", 0, 2, 2),
                ("across columns", -1, 1, 1),
                ("no columns", -(2**63) // width, 1, 0),
                ("no columns", None, 0, 1),
            ]
        ],
    )
    digests = store.table("left_digests").read()
    assert set(digests.columns) == {
        "table_name",
        "range_width",
        "range_no",
        "key_count",
        "digest",
    }
    assert {len(row.digest) for row in digests.collect()} == {32}

    folder = write_tables(tmp_path / "equal", left_rows=LEFT, right_rows=LEFT[::-1])
    JOBS["compare_range_digests"](spark, folder, store.folder)
    assert compare_stored_digests(spark, store.folder).collect() == []
    with pytest.raises(ValueError, match="different widths"):
        range_digests.find_differing_ranges(
            digests, store.table("right_digests").read()
        )


def test_digests_are_unchanged_with_broadcast_disabled(spark, tmp_path, monkeypatch):
    (df,) = tables(spark, write_tables(tmp_path, left_rows=LEFT), "left_rows")
    expected = compute_range_digests(df, layout(df)).collect()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(compute_range_digests(df.repartition(3), layout(df)), expected)


@pytest.mark.parametrize("widths", [(), (0, 10), (10, 25), (100, 10)])
def test_range_widths_must_be_ascending_multiples(widths):
    with pytest.raises(ValueError, match="multiple"):
        compute_range_digests(None, None, widths)
