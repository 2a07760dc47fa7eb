"""Tests for detecting shifted, truncated and renamed date columns from their values."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from templatelens.operators.assignment import choose
from tests.builders import make_warehouse_row, write_tables
from tests.comparing import JOBS, assert_same_rows
from tests.models import stored_rows

NOON = datetime(2024, 3, 10, 12)


def make_rows_from_columns(table, columns, first_id=0):
    cells = [(name, value) for name, values in columns.items() for value in values]
    return [
        make_warehouse_row(n, table, n, dates=[cell])
        for n, cell in enumerate(cells, first_id)
    ]


def shift_timestamps(times, minutes, **truncated_fields):
    return [
        (time + timedelta(minutes=minutes)).replace(**truncated_fields)
        for time in times
    ]


def test_detects_injected_time_shifts_and_truncation(spark, tmp_path):
    rng = random.Random(1)
    times = [
        datetime(1969, 12, 20) + timedelta(days=rng.uniform(0, 25)) for _ in range(400)
    ]
    midnight = dict(hour=0, minute=0, second=0, microsecond=0)
    changes = {
        "same": times,
        "india": shift_timestamps(times, 330),
        "half": shift_timestamps(times[:300], -840, microsecond=0) + times[300:],
        "millis": [t.replace(microsecond=t.microsecond // 1000 * 1000) for t in times],
        "days": shift_timestamps(times, 120, **midnight),
        "too far": shift_timestamps(times, 855),
    }
    ties = {
        "either way": shift_timestamps([NOON], 60) + shift_timestamps([NOON], -60),
        "late": shift_timestamps([NOON], 720),
    }
    left = dict.fromkeys(changes, times) | {
        "either way": [NOON],
        "late": shift_timestamps([NOON], 601),
    }
    right = changes | ties
    tables = {
        "left_rows": make_rows_from_columns("t", left),
        "right_rows": make_rows_from_columns("T", right),
    }
    result_df = JOBS["detect_time_shifts"](spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df.select("column_name", "shift_minutes", "cut_unit", "explained_share"),
        [
            ("same", 0, "microsecond", 1.0),
            ("india", 330, "microsecond", 1.0),
            ("half", -840, "second", 0.75),
            ("millis", 0, "millisecond", 1.0),
            ("days", 120, "day", 1.0),
            ("too far", 0, "microsecond", 0.0),
            ("either way", 60, "microsecond", 0.5),
            ("late", 120, "day", 1.0),
        ],
    )


def test_rename_matching_is_globally_optimal_not_greedy(spark, tmp_path):
    def date_range(start_offset):
        return [NOON + timedelta(days=start_offset + n) for n in range(20)]

    left = {
        "a": date_range(0),
        "b": date_range(4),
        "gone": date_range(500),
        "empty": [None],
        "kept": date_range(0),
    }
    right = {
        "x": date_range(-2),
        "y": date_range(1),
        "new": date_range(510),
        "kept": [None],
    }
    tables = {
        "left_rows": make_rows_from_columns("t", left)
        + make_rows_from_columns("unmigrated", left, 1000),
        "right_rows": make_rows_from_columns("T", right),
    }
    assert_same_rows(
        JOBS["match_renamed_date_columns"](spark, write_tables(tmp_path, **tables)),
        [
            ("t", "a", "x", 20, 20, 0.1),
            ("t", "b", "y", 20, 20, 0.15),
            ("t", "gone", None, 20, None, None),
            ("t", None, "new", None, 20, None),
        ],
    )


def test_renames_match_exhaustive_search(spark, data):
    expected = stored_rows.renamed_date_columns(
        data.rows("left_rows"), data.rows("right_rows")
    )
    assert_same_rows(JOBS["match_renamed_date_columns"](spark, data.path), expected)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("abcde"), st.sampled_from("wxyz")),
        st.tuples(st.integers(1, 3), st.integers(1, 3)),
        min_size=1,
    )
)
def test_assignment_matches_exhaustive_search_including_ties(weight_ratios):
    candidates = [(*pair, *ratio) for pair, ratio in weight_ratios.items()]
    weights = {pair: Fraction(*ratio) for pair, ratio in weight_ratios.items()}
    _, matching = stored_rows.find_best_matching(weights, "abcde", "wxyz")
    assert {candidates[n][:2] for n in choose(candidates)} == {
        p for p in matching.items() if p[1]
    }
