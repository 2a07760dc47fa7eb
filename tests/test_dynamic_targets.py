"""Tests for resolving dataset tables by propagating parameters from stages and triggers."""

import json

import pytest

from templatelens.functions import json_nodes
from templatelens.functions.settings import evaluate
from templatelens.functions.sql import literal
from tests.builders import (
    activity,
    expression,
    pointer,
    resource,
    make_submission,
    write_tables,
)
from tests.comparing import JOBS, DataSet, assert_same_rows
from tests.messy_templates import generate_messy_templates
from tests.models.dynamic_targets import resolve_dynamic_targets
from tests.models.template import Template

DEFAULT_STAGE = "(defaults)"
EXPRESSION_CASES = {
    None: None,
    "": "",
    "plain@text": "plain@text",
    "@@doubled": None,
    "[[bracket]": "[[bracket]",
    "@dataset().Name": "orders",
    "@concat('stg_', dataset().name, '_it''s, }ok')": "stg_orders_it's, }ok",
    "a_@{dataset().name}_@{ concat('x', dataset().name) }@": "a_orders_xorders@",
    "@dataset().other": None,
    "x_@{dataset().other}": None,
    "@toUpper(dataset().name)": "ORDERS",
    "@concat('a', toLower(concat('B', concat('_', dataset().name))))": "ab_orders",
    f"@{'concat(' * 60}'[deep]'{')' * 60}": "[deep]",
    "@dataset().place.Inner.T": "1.50",
    "@dataset().place.absent.t": None,
    "@createArray('a', dataset().name)": '["a","orders"]',
    "@concat('x', dataset().place)": None,
    "@concat('a', utcNow())": None,
    "@concat('a' 'b')": None,
    "@concat('a',)": None,
    "@concat('a'": None,
    "@concat('a'))": None,
    "@concat(replace(dataset().name, 'a', 'b'))": None,
    "[parameters('unset')]": None,
}
# Variable name -> (assigned values, expected target table).
VARIABLE_CASES = {
    "never": ([], "initial"),
    "once": (["fixed"], "fixed"),
    "twice": (["fixed", "fixed"], None),
    "computed": ([expression("@utcNow()")], None),
}


def foreach_activity(items, body):
    return activity("all", "ForEach", items=expression(items), activities=[body])


def execute_pipeline_activity(workflow, **arguments):
    return activity(
        "call", "ExecutePipeline", pipeline=pointer(workflow), parameters=arguments
    )


def copy_activity(name, dataset):
    return {**activity(name, "Copy"), "outputs": [dataset]}


def workflow(name, *activities, **defaults):
    parameters = {
        key: {"type": "string", "defaultValue": value}
        for key, value in defaults.items()
    }
    return resource("pipelines", name, activities=activities, parameters=parameters)


def write_loader_inputs(folder, templates, files=(), **extra_tables):
    empty_loader_tables = dict.fromkeys(
        ["loader_templates", "loader_parameter_files"], []
    )
    extra_tables = empty_loader_tables | extra_tables
    return write_tables(
        folder, factory_templates=templates, parameter_files=files, **extra_tables
    )


@pytest.fixture(scope="module")
def targets(spark, tmp_path_factory):
    table_param = expression("@pipeline().parameters.table")
    item_copy = copy_activity(
        "each", pointer("any", name=expression("@item().t"), area="@{item().s}")
    )
    inner_copy = copy_activity("inner", pointer("any", name="@item()"))
    flow_steps = {
        "sources": [{"name": "in", "dataset": pointer("any", name="from_step")}],
        "sinks": [{"name": "out", "dataset": pointer("any", name=table_param)}],
    }
    flow = pointer("flow")
    trigger_target = {
        "pipelineReference": pointer("TOP"),
        "parameters": {"Table": "[parameters('chosen')]"},
    }
    template = make_submission(
        1,
        resource("triggers", "nightly", pipelines=[trigger_target]),
        resource(
            "globalparameters", "default", prefix={"value": "[parameters('prefix')]"}
        ),
        workflow("top", execute_pipeline_activity("middle", table=table_param)),
        workflow(
            "middle",
            execute_pipeline_activity(
                "bottom",
                table="@{pipeline().globalParameters.prefix}@{pipeline().parameters.table}",
            ),
        ),
        workflow(
            "bottom",
            copy_activity("load", pointer("any", name=table_param)),
            execute_pipeline_activity("middle", table=table_param),
        ),
        workflow(
            "loop",
            foreach_activity("@pipeline().parameters.list", item_copy),
            list="[parameters('tables')]",
        ),
        workflow(
            "flows",
            activity("run", "ExecuteDataFlow", dataflow=flow),
            table="by_default",
        ),
        workflow(
            "other",
            copy_activity(
                "unknown", pointer("any", name=expression("@variables('x')"))
            ),
            copy_activity("plain", pointer("fixed")),
        ),
        resource(
            "pipelines",
            "variables",
            variables={name: {"defaultValue": "initial"} for name in VARIABLE_CASES},
            activities=[
                *(
                    copy_activity(v, pointer("any", name=f"@variables('{v}')"))
                    for v in VARIABLE_CASES
                ),
                *(
                    activity(
                        "set", "SetVariable", variableName=name.upper(), value=value
                    )
                    for name, (values, _) in VARIABLE_CASES.items()
                    for value in values
                ),
            ],
        ),
        workflow(
            "nested",
            foreach_activity(
                "@pipeline().parameters.areas",
                foreach_activity("@item().tables", inner_copy),
            ),
            areas=[{"tables": ["x", "y"]}, {"tables": []}, {}],
        ),
        resource("dataflows", "flow", typeProperties=flow_steps),
        resource("datasets", "fixed", typeProperties={"table": "Orders"}),
        resource(
            "datasets",
            "any",
            parameters={"name": {}, "area": {"defaultValue": "core"}},
            typeProperties={
                "schema": "@dataset().area",
                "table": expression("@dataset().name"),
            },
        ),
        parameters={
            "chosen": {"defaultValue": "orders"},
            "prefix": {"defaultValue": "stg_"},
            "tables": {"defaultValue": [{"s": "a", "t": "1"}, {"s": "b", "t": 2}]},
        },
    )
    files = [
        dict(
            file_id=i,
            factory_id=1,
            stage_name=stage,
            body=json.dumps({"parameters": overrides}),
        )
        for i, (stage, overrides) in enumerate(
            [("dev", {}), ("prod", {"CHOSEN": {"value": 'li"ve'}})]
        )
    ]
    folder = write_loader_inputs(tmp_path_factory.mktemp("targets"), [template], files)
    return JOBS["resolve_dynamic_targets"](spark, folder).collect()


def get_target_tables(targets, activity_name, trigger=None, stage="dev"):
    return {
        (row.access, row.status, row.target_schema, row.target_table)
        for row in targets
        if (row.activity, row.trigger_name, row.stage_name)
        == (activity_name, trigger, stage)
    }


def test_evaluates_setting_expressions(spark):
    place_node = json_nodes.to_node(literal('{"inner":{"t":1.50,"T":2}}'))
    scope = f"""array(named_struct('key', 'dataset().name', 'value', 'orders'),
        named_struct('key', 'dataset().place', 'value', {place_node}))"""
    result_df = (
        spark.createDataFrame([(text,) for text in EXPRESSION_CASES], "text string")
        .selectExpr("text", f"{evaluate(json_nodes.from_text('text'), scope)} AS node")
        .selectExpr("text", f"{json_nodes.value('node')} AS value")
    )
    assert dict(result_df.collect()) == EXPRESSION_CASES


def test_stage_parameters_propagate_through_trigger_and_cyclic_calls(targets):
    for stage, table in (
        ("dev", "stg_orders"),
        ("prod", 'stg_li"ve'),
        (DEFAULT_STAGE, "stg_orders"),
    ):
        actual = get_target_tables(targets, "load", "nightly", stage)
        assert actual == {("write", "resolved", "core", table)}


def test_foreach_over_static_list_resolves_each_table(targets):
    assert get_target_tables(targets, "each") == {
        ("write", "resolved", "a", "1"),
        ("write", "resolved", "b", "2"),
    }


def test_nested_foreach_expands_each_outer_item(targets):
    assert {table for *_, table in get_target_tables(targets, "inner")} == {
        "x",
        "y",
        None,
    }


@pytest.mark.parametrize("name", VARIABLE_CASES)
def test_variable_resolves_only_if_constant(targets, name):
    assert [table for *_, table in get_target_tables(targets, name)] == [
        VARIABLE_CASES[name][1]
    ]


def test_data_flow_steps_resolve_own_arguments_but_not_workflow_parameters(targets):
    assert get_target_tables(targets, "run") == {
        ("read", "resolved", "core", "from_step"),
        ("write", "unresolved", "core", None),
    }


def test_distinguishes_literal_from_unresolved_tables(targets):
    assert get_target_tables(targets, "plain") == {("write", "literal", None, "orders")}
    assert get_target_tables(targets, "unknown") == {
        ("write", "unresolved", "core", None)
    }


def assert_matches_model(spark, data):
    expected = {
        (source, *row)
        for source, files in (
            ("factory", "parameter_files"),
            ("loader", "loader_parameter_files"),
        )
        for row in resolve_dynamic_targets(
            list(map(Template, data.rows(f"{source}_templates"))), data.rows(files)
        )
    }
    assert_same_rows(JOBS["resolve_dynamic_targets"](spark, data.path), expected)
    return expected


def test_sample_targets_match_exhaustive_reference_model(spark, sample):
    statuses = [row[-1] for row in assert_matches_model(spark, sample)]
    assert min(map(statuses.count, ("literal", "resolved", "unresolved"))) > 100


def test_corrupted_templates_and_cyclic_calls_match_reference_model(spark, tmp_path):
    def make_cyclic_workflow(name, suffix):
        calls = (
            execute_pipeline_activity(callee, t=f"@{{pipeline().parameters.t}}{suffix}")
            for callee in "abcd"
        )
        load = copy_activity("load", pointer("any", n="@pipeline().parameters.t"))
        return workflow(name, *calls, load, t="")

    dynamic_dataset = resource(
        "datasets", "any", typeProperties={"table": "@dataset().n"}
    )
    cyclic_template = make_submission(
        1,
        dynamic_dataset,
        *map(make_cyclic_workflow, "abcd", ["", "", "c", "d"]),
        factory_id=99,
    )
    templates, files = generate_messy_templates(1).values()
    assert_matches_model(
        spark,
        DataSet(write_loader_inputs(tmp_path, [*templates, cyclic_template], files)),
    )


def test_deduplicates_converging_call_paths(spark, tmp_path):
    branches = [
        workflow(
            f"{side}{n}",
            execute_pipeline_activity(f"a{n + 1}"),
            execute_pipeline_activity(f"b{n + 1}"),
        )
        for n in range(40)
        for side in "ab"
    ]
    leaf = workflow("a40", copy_activity("load", pointer("fixed")))
    trigger = resource(
        "triggers", "t", pipelines=[{"pipelineReference": pointer("a0")}]
    )
    static_dataset = resource("datasets", "fixed", typeProperties={"table": "orders"})
    folder = write_loader_inputs(
        tmp_path, [make_submission(1, *branches, leaf, trigger, static_dataset)]
    )
    result_df = JOBS["resolve_dynamic_targets"](spark, folder)
    assert_same_rows(
        result_df.select("trigger_name", "workflow"), [("t", "a40"), (None, "a40")]
    )


@pytest.mark.parametrize(
    ("loaded", "expected"),
    [
        ("orders", [("orders", 1, 2, 3, "ready"), ("idle", 0, 0, 0, "unused")]),
        (
            "@utcNow()",
            [
                ("orders", 1, 1, 2, "ready"),
                ("idle", 0, 0, 0, "no_known_use"),
                (None, 0, 1, 1, "unresolved"),
            ],
        ),
    ],
)
def test_table_usage_counts_factory_loader_and_unresolved_targets(
    spark, tmp_path, loaded, expected
):
    dynamic_dataset = resource(
        "datasets", "any", typeProperties={"table": "@dataset().name"}
    )
    load = copy_activity("load", pointer("any", name="@toUpper('orders')"))
    query = activity(
        "check", "Lookup", source={"query": "SELECT * FROM orders, legacy, typo"}
    )
    loader = workflow("w", copy_activity("load", pointer("any", name=loaded)))
    folder = write_loader_inputs(
        tmp_path,
        [make_submission(1, dynamic_dataset, workflow("w", load, load, query))],
        loader_templates=[make_submission(1, dynamic_dataset, loader)],
        left_objects=[
            {"object_name": n, "object_type": "U"} for n in ("Orders", "Legacy", "Idle")
        ],
        right_tables=[{"table_name": "ORDERS"}],
    )
    common_rows = [("legacy", 1, 0, 1, "blocks_cutover"), ("typo", 1, 0, 1, "unknown")]
    assert_same_rows(
        JOBS["table_usage"](spark, folder),
        [
            (name, name not in (None, "typo"), name == "orders", *rest)
            for name, *rest in expected + common_rows
        ],
    )
