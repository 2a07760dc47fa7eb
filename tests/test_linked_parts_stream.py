"""Late-arriving parts complete, extend, invalidate or repair only their own linked sets."""

import os
from functools import partial

import pytest

from templatelens.plans.streams import stream_linked_files
from templatelens.sources.store import Store
from templatelens.sources.template_files import list_parts
from templatelens.streaming.arrivals import process_new_files
from templatelens.streaming.runner import StreamRunner
from templatelens.templates.archive import SnapshotArchive
from tests.builders import pointer, resource
from tests.comparing import assert_same_rows
from tests.interruptions import stopped_after_writing
from tests.test_linked_sets import LOAD_ACTIVITY, make_part_body

COMPLETED, EXTENDED, SPOILED, MENDED, OUTDATED, UNTOUCHED = range(1, 7)
SECONDS_PER_DAY = 24 * 3600


def dataset(name):
    return make_part_body(resource("datasets", name, linkedServiceName=pointer("db")))


def write_part_files(folder, day, parts):
    for (template_id, part_no), body in parts.items():
        (template_dir := folder / "7" / str(template_id)).mkdir(
            parents=True, exist_ok=True
        )
        (path := template_dir / f"day{day}_{part_no}.json").write_text(body)
        os.utime(path, (day * SECONDS_PER_DAY, day * SECONDS_PER_DAY))


def test_each_set_uses_latest_parts_after_restart(spark, tmp_path, store):
    folder = tmp_path / "parts"

    def run_stream():
        summary_df = stream_linked_files(spark, str(folder), store.folder)
        reopened = Store(spark, store.folder)
        unfinished_df = reopened.keyed_table("unfinished_sets", ["template_id"]).read()
        return (
            summary_df,
            SnapshotArchive(reopened),
            unfinished_df.select("template_id", "problem"),
        )

    initial_parts = {
        (COMPLETED, 1): dataset("second"),
        (EXTENDED, 0): make_part_body(
            resource("pipelines", "w", ["datasets/orders"], activities=[LOAD_ACTIVITY])
        ),
        (SPOILED, 0): dataset("twin"),
        (MENDED, 0): '{"resources": [',
        (OUTDATED, 0): dataset("newer"),
        (UNTOUCHED, 0): dataset("alone"),
    }
    write_part_files(folder, 100, initial_parts)
    _, archive, unfinished_df = run_stream()
    load_ids = dict(archive.snapshots().select("template_id", "load_id").collect())
    assert load_ids.keys() == {EXTENDED, SPOILED, OUTDATED, UNTOUCHED}
    assert dict(unfinished_df.collect()).keys() == {COMPLETED, MENDED}

    late_parts = {
        (COMPLETED, 0): dataset("first"),
        (EXTENDED, 1): dataset("orders"),
        (SPOILED, 1): dataset("Twin"),
        (MENDED, 0): dataset("mended"),
    }
    write_part_files(folder, 101, late_parts)
    write_part_files(folder, 50, {(OUTDATED, 0): dataset("older")})
    with stopped_after_writing("received_parts"):
        run_stream()
    summary_df, archive, unfinished_df = run_stream()
    assert_same_rows(unfinished_df, [(SPOILED, "two resources are datasets/twin")])
    assert_same_rows(
        archive.history("datasets").select("template_id", "dataset"),
        [
            (COMPLETED, "first"),
            (COMPLETED, "second"),
            (EXTENDED, "orders"),
            (MENDED, "mended"),
            (OUTDATED, "newer"),
            (UNTOUCHED, "alone"),
        ],
    )
    count_columns = ("linked_dependencies", "clash_count", "resolved_references")
    zero_count_parts = [
        (COMPLETED, 0),
        (COMPLETED, 1),
        (EXTENDED, 1),
        (MENDED, 0),
        (OUTDATED, 0),
    ]
    assert_same_rows(
        summary_df.select("template_id", "part_no", "status", *count_columns),
        [
            *(
                (*key, "imported", 0, 0, 0)
                for key in [*zero_count_parts, (UNTOUCHED, 0)]
            ),
            (EXTENDED, 0, "imported", 1, 0, 1),
            *((SPOILED, part_no, "failed", 0, 1, None) for part_no in (0, 1)),
        ],
    )
    unchanged_df = archive.snapshots().filter(f"load_id = '{load_ids[UNTOUCHED]}'")
    assert_same_rows(unchanged_df.select("template_id"), [(UNTOUCHED,)])


def test_checkpoint_does_not_grow_with_part_count(spark, tmp_path, store):
    write_part_files(
        tmp_path / "parts",
        100,
        {(number, 0): dataset("alone") for number in range(200)},
    )
    with stopped_after_writing("received_parts"):
        stream_linked_files(spark, str(tmp_path / "parts"), store.folder)
    received_df = store.table("received_parts").read()
    assert received_df.count() == 200
    assert len(received_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    (source_log,) = tmp_path.glob("output/checkpoints/*/sources/0/0")
    assert len(source_log.read_text().splitlines()) < 10


def test_running_stream_processes_each_new_file_once(spark, tmp_path, store):
    folder, batches = tmp_path / "parts", []

    def write_batch(batch_df, batch_id):
        batches.append([os.path.basename(row.path) for row in batch_df.collect()])
        if batch_id:
            raise RuntimeError("stopped on purpose")
        write_part_files(folder, 50, {(1, 1): dataset("second")})

    write_part_files(folder, 100, {(1, 0): dataset("first")})
    runner = StreamRunner(store, "1 second")
    with pytest.raises(Exception, match="stopped on purpose"):
        process_new_files(
            runner, "arrived", partial(list_parts, spark, str(folder)), write_batch
        )
    assert batches == [["day100_0.json"], ["day50_1.json"]]
