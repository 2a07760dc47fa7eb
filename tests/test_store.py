"""Test that table writes are atomic, skip replayed batches and retain existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from templatelens.session import get_shared_folder
from templatelens.sources.store import Store
from tests.comparing import assert_same_rows


def test_replace_and_append(spark, store):
    table = store.table("numbers")
    assert not table.exists()
    table.append(spark.range(5, 7))
    table.replace(table.read().selectExpr("id * 2 AS id"))
    table.append(spark.range(1))
    assert_same_rows(
        Store(spark, store.folder).table("numbers").read(), [(0,), (10,), (12,)]
    )


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.table("nothing").read()


def test_failed_write_preserves_previous_contents(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(table.read(), [(0,), (1,)])


def test_replace_retains_existing_files(spark, store):
    store.publish("numbers", spark.range(2))
    paths_before = set(Path(store.folder).rglob("*"))
    store.publish("numbers", spark.range(3))
    assert paths_before < set(Path(store.folder).rglob("*"))


def test_replayed_batch_is_skipped(spark, store):
    table = store.table("numbers")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_compaction_preserves_upserts_and_deletes(spark, store):
    table, expected = store.keyed_table("values", ["key"]), {}
    for batch_id in range(20):
        changes = [
            (batch_id % 5, batch_id, False),
            (None, batch_id, False),
            ((batch_id + 2) % 5, batch_id, True),
        ]
        changes_df = spark.createDataFrame(changes, "key int, value int, gone boolean")
        table.upsert(changes_df.coalesce(1), batch_id, deleted="gone")
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
    assert_same_rows(
        table.read(), [item for item in expected.items() if item[1] is not None]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 5


def test_empty_partitioned_table_preserves_columns(spark, store):
    store.table("parts").replace(
        spark.range(0).selectExpr("'a' AS part", "id"), ["part"]
    )
    assert Store(spark, store.folder).table("parts").read().columns == ["part", "id"]


def test_duplicate_keys_are_reported_in_normalized_form(spark, store, caplog):
    names_df = spark.createDataFrame(
        [("a",), ("A ",), (" a",), (None,), (None,)], "name string"
    )
    store.publish("names", names_df, ["name"])
    assert_same_rows(store.table("names_repeated_keys").read(), [("a", 2), (None, 2)])
    assert "2 findings" in caplog.text


def test_store_path_can_contain_glob_characters(spark, tmp_path):
    assert (
        Store(spark, tmp_path / "run [1] {a,b}")
        .publish("numbers", spark.range(3))
        .count()
        == 3
    )


def test_default_output_is_under_checkpoint_dir(spark):
    assert Store(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
