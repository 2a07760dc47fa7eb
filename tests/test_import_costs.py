"""Imports avoid unnecessary parsing and copying, and use all available cores."""

import json
import re

import pytest

from templatelens.functions import json_documents
from templatelens.functions.arrays import collect_descendants
from templatelens.sources.tables import rebalance_partitions, read_table
from templatelens.templates import activities, embedded_code, workflows
from templatelens.templates.documents import parse_templates, sound_templates
from templatelens.templates.shredded import stage_for_shredding
from tests.builders import (
    activity,
    expression,
    pointer,
    resource,
    make_submission,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def templates(spark, tmp_path_factory):
    copy = activity("copy", "Copy", source={"sqlReaderQuery": "SELECT 1"})
    inner = activity("inner", "Copy") | {"outputs": [pointer("d")]}
    call = activity("call", "SqlServerStoredProcedure", storedProcedureName="p")
    loop = activity("loop", "ForEach", items=expression("@x"), activities=[inner, call])
    malformed = activity("misshapen", "ForEach", activities="none", expression=[1])
    workflow = resource(
        "pipelines",
        "w",
        needs=["datasets/d"],
        activities=[copy, loop, None, malformed],
        parameters={"day": {"type": "string"}},
    )
    export = make_submission(
        1, workflow, resource("pipelines", "empty"), resource("datasets", "d")
    )
    for key in ("outputs", "sqlReaderQuery", "storedProcedureName"):
        export["body"] = export["body"].replace(key, f"\\u{ord(key[0]):04x}{key[1:]}")
    folder = write_tables(
        tmp_path_factory.mktemp("exports"), factory_templates=[export]
    )
    return sound_templates(read_table(spark, folder, "factory_templates"))


@pytest.fixture(scope="module")
def staged(templates):
    return stage_for_shredding(templates)


def get_allocated_bytes(spark):
    """Return the total bytes allocated by the JVM thread serving the current Python thread."""
    java = spark._jvm.java.lang
    bean_class = java.Class.forName("com.sun.management.ThreadMXBean")
    getter = bean_class.getMethod("getCurrentThreadAllocatedBytes", None)
    return getter.invoke(java.management.ManagementFactory.getThreadMXBean(), None)


def get_task_sizes(df):
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return [size for _, size in partition_counts.collect()]


def test_shallow_tree_is_not_copied_for_unused_depth_levels(spark):
    size = 10_000_000
    descendants = collect_descendants(
        "''", "text", "IF(text = '', array(repeat('x', n)), array())"
    )
    # Spark evaluates an inline VALUES table in the calling thread.
    df = spark.sql(f"VALUES ({size}) AS sizes(n)").selectExpr(f"size({descendants})")
    bytes_before = get_allocated_bytes(spark)
    assert df.collect() == [(1,)]
    assert size < get_allocated_bytes(spark) - bytes_before < 30 * size


def test_collects_all_descendants_at_every_depth(spark):
    descendants = collect_descendants("id", "n", "IF(n > 0, array(n - 1), array())")
    depths = spark.range(140).union(spark.range(1022, 1024))
    for depth, actual in depths.selectExpr("id", descendants).collect():
        assert actual == list(reversed(range(depth)))


def test_preserves_decimal_formatting_without_reparsing(spark, monkeypatch):
    monkeypatch.setattr(json_documents, "parse_document", lambda text: "string(NULL)")
    parameters = '{"p":{"defaultValue":1.50}}'
    dataset = '{"type":"Microsoft.DataFactory/factories/datasets","n":[-0,1E+2,"2.50,","1.0"]}'
    body = f'{{"version": 0.10, "parameters": {parameters}, "resources": [2.5, null, {dataset}]}}'
    (row,) = parse_templates(spark.createDataFrame([(body,)], "body string")).collect()
    assert [(r.resource_pos, r.resource) for r in row.resource_texts] == [(2, dataset)]
    assert json.loads(row.parameters) == {"p": {"defaultValue": "1.50"}}


@pytest.mark.parametrize(
    "build",
    [
        activities.all_activities,
        activities.activity_references,
        activities.foreach_loops,
        activities.copy_attributes,
        workflows.workflows,
        workflows.workflow_parameters,
        workflows.workflow_dependencies,
        workflows.dependency_lists,
    ],
)
def test_staged_results_match_without_scanning_raw_pipelines(
    templates, staged, capsys, build
):
    build(staged).explain()
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", capsys.readouterr().out
    )
    assert "resources_pipelines" not in scanned_columns
    expected = build(templates).collect()
    assert expected
    assert_same_rows(build(staged), expected)


def test_activity_prefilter_matches_unicode_escaped_keys(staged):
    assert_same_rows(
        activities.activity_references(staged).select("activity"), [("inner",)]
    )
    assert_same_rows(embedded_code.sql_queries(staged).select("activity"), [("copy",)])
    assert_same_rows(
        embedded_code.procedure_parameters(staged).select("activity"), [("call",)]
    )


@pytest.mark.parametrize("n_splits", [1, 3])
def test_rebalances_partitions_evenly_when_a_core_would_be_idle(spark, n_splits):
    sizes = get_task_sizes(
        rebalance_partitions(spark.range(6000, numPartitions=n_splits), "id", 1000)
    )
    assert (len(sizes), sum(sizes)) == (6, 6000)
    assert max(sizes) < 1150


@pytest.mark.parametrize(("n_rows", "n_splits"), [(6000, 2), (6000, 41), (0, 1)])
def test_skips_shuffle_when_partitions_use_all_cores(spark, n_rows, n_splits):
    df = spark.range(n_rows, numPartitions=n_splits)
    assert rebalance_partitions(df, "id", 1000) is df
