"""Tests that date column selection does not broadcast a column catalog through the driver."""

import re

import pytest

from templatelens.plans._inputs import read_warehouse
from templatelens.warehouses.date_columns import date_column_pairs, profile_targets


@pytest.mark.parametrize("choose", [date_column_pairs, profile_targets])
def test_column_catalogs_use_sort_merge_join(spark, sample, capsys, choose):
    choose(
        *(read_warehouse(spark, sample.path, side) for side in ("left", "right"))
    ).explain()
    join_strategies = re.findall(
        r"(\w+Join) \[table_key#\d+, column_key#", capsys.readouterr().out
    )
    assert set(join_strategies) == {"SortMergeJoin"}
