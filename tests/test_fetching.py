"""Tests that fetching documents by key avoids a shuffle, regardless of how many are selected."""

import re

import pytest

from templatelens.operators import fetching, joins
from templatelens.operators.fetching import fetch_rows_by_key, origin
from templatelens.plans._inputs import read_submissions
from templatelens.session import stage
from templatelens.templates import documents
from tests.comparing import assert_same_rows
from tests.models import factories

EXPECTED = [(n, f"text {n}", -n) for n in range(0, 600, 3)]


def fetch_selected_rows(df):
    keys_df = df.select("id", origin(df), -df.id).filter("id % 3 = 0")
    return fetch_rows_by_key(df, keys_df, "id", lambda batch_df: batch_df)


@pytest.fixture
def texts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield spark.range(600, numPartitions=20).selectExpr(
        "id", "concat('text ', id) AS body"
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_batches_prune_files_and_avoid_shuffle(texts, monkeypatch, capsys):
    monkeypatch.setattr(fetching, "stage", lambda df: df.explain() or stage(df))
    assert_same_rows(fetch_selected_rows(stage(texts)), EXPECTED)
    plans = capsys.readouterr().out
    assert (
        1
        < plans.count("BroadcastHashJoin")
        == len(re.findall("DataFilters.*file_path", plans))
    )
    assert "hashpartitioning" not in plans


def test_fetches_rows_from_non_file_source(texts):
    assert_same_rows(fetch_selected_rows(texts), EXPECTED)


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, 1000])
def test_current_templates_match_reference_model_for_long_history(
    spark, data, monkeypatch, limit
):
    monkeypatch.setattr(documents, "SHORT_HISTORY_PER_CORE", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    current_df = documents.current_templates(read_submissions(spark, data.path))
    expected = [
        (t.factory, t.id, len(t.resources)) for t in factories.current(data.templates)
    ]
    assert_same_rows(
        current_df.selectExpr("factory_id", "template_id", "size(resources)"), expected
    )
