"""Multi-file exports: assembly, cross-part reference resolution and per-set failure isolation."""

import pytest

from templatelens.plans.template_imports import import_linked_files
from templatelens.sources.store import Store
from templatelens.sources.template_files import read_linked_parts
from templatelens.templates.archive import SnapshotArchive
from tests.builders import activity, pointer, resource, make_submission
from tests.comparing import assert_same_rows, collect_rows

LOAD_ACTIVITY = activity("load", "Copy") | {
    "inputs": [pointer("ORDERS"), pointer("gone")]
}
DEPENDENCIES = ["datasets/orders", "datasets/near", "datasets/gone", "datasets/"]
ZONE_PARAMETER = {"zone": {"type": "string", "defaultValue": "1.50"}}


def make_part_body(*resources, **parameters):
    return make_submission(0, *resources, parameters=parameters)["body"]


SETS = {
    1: {
        0: make_part_body(
            resource("pipelines", "w", DEPENDENCIES, activities=[LOAD_ACTIVITY]),
            resource("datasets", "near"),
            **ZONE_PARAMETER,
            size={"defaultValue": 8},
        ),
        1: make_part_body(
            resource("datasets", "orders", linkedServiceName=pointer("db")),
            **ZONE_PARAMETER,
        ),
        2: make_part_body(
            resource("datasets", ""), SIZE={"defaultValue": 9}, empty=None
        ),
    },
    2: {
        0: make_part_body(resource("datasets", "twin"), resource("datasets", "single")),
        1: make_part_body(resource("DATASETS", "Twin "), resource("datasets", "twin")),
    },
    3: {0: make_part_body(resource("datasets", "fine")), 1: '{"resources": ['},
    4: {0: make_part_body(), 2: make_part_body()},
    5: {0: make_part_body(), 1: ""},
    6: {0: make_part_body(resource("datasets", "alone"))},
}


def write_sets(folder, sets):
    for template_id, parts in sets.items():
        (template_dir := folder / "7" / str(template_id)).mkdir(parents=True)
        (template_dir / "Export_master.json").write_text("no part")
        for part_no, body in parts.items():
            (template_dir / f"Export2024_{part_no}.json").write_text(body)
    return str(folder)


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    store = Store(spark)
    folder = write_sets(tmp_path_factory.mktemp("sets"), SETS)
    summary_df = import_linked_files(spark, folder, store.folder)
    report_names = ("failed_sets", "resource_clashes", "parameter_conflicts")
    tables = {name: store.table(name).read() for name in report_names}
    for name in ("datasets", "template_parameters", "activity_references"):
        tables[name] = SnapshotArchive(store).history(name)
    return store, summary_df, tables


def test_summary_includes_every_part(imported):
    assert_same_rows(
        imported[1].drop("factory_id"),
        [
            (1, 0, "imported", 2, 2, 1, 1, 2, 0, 1),
            (1, 1, "imported", 1, 1, 0, 0, 0, 0, 0),
            (1, 2, "imported", 1, 2, 0, 0, 0, 0, 0),
            (2, 0, "failed", 2, 0, 0, 0, 0, 1, None),
            (2, 1, "failed", 2, 0, 0, 0, 0, 2, None),
            (3, 0, "failed", 1, 0, 0, 0, 0, 0, None),
            *(
                (*key, "failed", *[0] * 6, None)
                for key in [(3, 1), (4, 0), (4, 2), (5, 0), (5, 1)]
            ),
            (6, 0, "imported", 1, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_resolves_references_across_parts_and_deduplicates_parameters(imported):
    tables = imported[2]
    references = tables["activity_references"].select(
        "reference_name", "linked_service"
    )
    assert_same_rows(references, [("ORDERS", "db"), ("gone", None)])
    parameters = tables["template_parameters"].select("parameter_name", "default_value")
    assert_same_rows(parameters, [("zone", "1.50"), ("size", "8"), ("empty", None)])


def test_failed_set_records_error_and_imports_no_rows(imported):
    tables = imported[2]
    assert {row.template_id for row in tables["datasets"].collect()} == {1, 6}
    assert_same_rows(
        tables["failed_sets"],
        [
            (2, 7, "two resources are datasets/twin"),
            (3, 7, "part 1: the body is not exactly one strict JSON object or array"),
            (4, 7, "a part is missing or there twice"),
            (5, 7, "part 1: the body is not exactly one strict JSON object or array"),
        ],
    )


def test_reports_conflicts_with_part_numbers(imported):
    assert collect_rows(imported[2]["resource_clashes"]) == [
        (2, "datasets", "twin", [0, 1], 3)
    ]
    assert collect_rows(imported[2]["parameter_conflicts"]) == [(1, "size", [0, 2], 2)]


def test_rerun_overwrites_all_output(spark, imported, tmp_path):
    changed = {
        1: {0: "{"},
        3: {0: make_part_body(), 1: make_part_body(resource("datasets", "mended"))},
    }
    import_linked_files(spark, write_sets(tmp_path, changed), imported[0].folder)
    store = Store(spark, imported[0].folder)
    datasets = (
        SnapshotArchive(store).history("datasets").select("template_id", "dataset")
    )
    assert_same_rows(datasets, [(3, "mended")])
    assert store.table("resource_clashes").read().isEmpty()


def test_raises_for_part_outside_set_directory(spark, tmp_path):
    (tmp_path / "stray_0.json").write_text("{}")
    with pytest.raises(Exception, match="stray_0.json"):
        read_linked_parts(spark, str(tmp_path)).collect()


def test_reads_many_small_files_in_few_partitions_without_driver_listing(
    spark, tmp_path
):
    sets = {template_id: {0: make_part_body(), 1: ""} for template_id in range(200)}
    parts_df = read_linked_parts(spark, write_sets(tmp_path, sets))
    expected = [
        (n, no, body or None, not body) for n in sets for no, body in sets[n].items()
    ]
    actual = parts_df.selectExpr(
        "template_id", "part_no", "body", "exported_at IS NULL"
    )
    assert_same_rows(actual, expected)
    assert parts_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert not any(path.endswith(".json") for path in parts_df.inputFiles())
