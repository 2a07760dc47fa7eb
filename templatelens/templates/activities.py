"""Build the shredded tables for workflow activities."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import deduplicate_consecutive, flat_map, lookup
from templatelens.functions.sql import let, literal, alias_expressions, struct, unpack
from templatelens.functions.text import fold, reference_key
from templatelens.templates import activity_lists as lists
from templatelens.templates.connections import DATASET_SERVICE
from templatelens.templates.documents import (
    DATASETS,
    WORKFLOWS,
    build_resource_index,
    of_kind,
    resources,
)

WORKFLOW_KEY = ("template_id", "workflow")

_WORKFLOW_KEY_EXPRS = ("template_id", "resource_name AS workflow")


def with_trees(templates: DataFrame) -> DataFrame:
    """Add a ``trees`` column with one ``(workflow, tree)`` per workflow, unless already staged."""
    if "trees" in templates.columns:
        return templates
    tree_struct = struct(workflow="r.resource_name", tree=lists.tree("r.resource"))
    trees = struct(trees=f"transform({of_kind(WORKFLOWS)}, r -> {tree_struct})")
    return templates.selectExpr("*", unpack(trees))


def with_searches(templates: DataFrame) -> DataFrame:
    """Add a ``searches`` column of each workflow's activities found by key, unless already staged."""
    if "searches" in templates.columns:
        return templates
    search_struct = struct(
        workflow="r.resource_name", found=lists.find_activities_by_key("r.resource")
    )
    searches = struct(searches=f"transform({of_kind(WORKFLOWS)}, r -> {search_struct})")
    return templates.selectExpr("*", unpack(searches))


def activity_trees(templates: DataFrame) -> DataFrame:
    """Return one row per workflow with its three-level activity ``tree``."""
    return with_trees(templates).selectExpr("template_id", "inline(trees)")


def activity_tree(templates: DataFrame) -> DataFrame:
    """Return the activities at levels 1 to 3 as parent-child rows, identified by a dotted path."""
    return (
        activity_trees(templates)
        .selectExpr(*WORKFLOW_KEY, "size(tree) AS total", "inline(tree)")
        .selectExpr(
            *WORKFLOW_KEY,
            "activity_path",
            "tree_level",
            "activity_no",
            "activity",
            "activity_type",
            "ancestors[tree_level - 1].activity AS parent_activity",
            "ancestors[tree_level - 1].activity_type AS parent_type",
            "if_branch",
            "switch_value",
            "test_value",
            "test_type",
            "bigint(child_count) AS child_count",
            "bigint(total) AS workflow_activity_count",
        )
    )


def activities_wide(templates: DataFrame) -> DataFrame:
    """Return one row per leaf activity, with its ancestors flattened into columns.

    Only the leaf's own branch and its parent's condition are populated.
    """
    leaves = "explode_outer(filter(tree, a -> a.child_count = 0)) AS leaf"
    branch = "coalesce(leaf.if_branch, leaf.switch_value)"
    path_to_leaf = (
        f"array_append(leaf.ancestors, {lists.as_ancestor('leaf', 'leaf.child_count')})"
    )
    return (
        activity_trees(templates)
        .selectExpr(*WORKFLOW_KEY, "size(tree) AS total", leaves)
        .selectExpr(
            "*", *(f"get({path_to_leaf}, {level}) AS l{level}" for level in (1, 2, 3))
        )
        .selectExpr(
            *WORKFLOW_KEY,
            *alias_expressions(
                l1_no="l1.activity_no",
                l2_no="l2.activity_no",
                l3_no="l3.activity_no",
                workflow_activity_count="bigint(total)",
                l1_activity="l1.activity",
                l1_type="l1.activity_type",
                l1_child_count="coalesce(l1.child_count, 0L)",
                l1_test="IF(leaf.tree_level = 2, l1.test_value, NULL)",
                l2_activity="l2.activity",
                l2_type="l2.activity_type",
                l2_child_count="coalesce(l2.child_count, 0L)",
                l2_branch=f"IF(leaf.tree_level = 2, {branch}, NULL)",
                l2_test="IF(leaf.tree_level = 3, l2.test_value, NULL)",
                l3_activity="l3.activity",
                l3_type="l3.activity_type",
                l3_branch=f"IF(leaf.tree_level = 3, {branch}, NULL)",
            ),
        )
    )


def all_activities(templates: DataFrame) -> DataFrame:
    """Return the elements of each workflow's ``activities`` arrays at any depth, with their JSON."""
    name_and_type = json.read("a.node", activity=lists.NAME, activity_type=lists.TYPE)
    return (
        with_searches(templates)
        .selectExpr("template_id", "inline(searches)")
        .selectExpr(*WORKFLOW_KEY, "posexplode(found) AS (position, a)")
        .selectExpr(
            *WORKFLOW_KEY,
            "position + 1 AS activity_no",
            "a.json_level",
            unpack(name_and_type),
            *alias_expressions(activity_json=json.fragment("a.node")),
        )
    )


def activity_references(templates: DataFrame) -> DataFrame:
    """Return the input and output datasets of :func:`all_activities`, with their linked services.

    Activities with the same normalized name share one ``reference_no`` sequence per direction.
    """
    activity_struct = json.read(
        "a.node",
        activity=lists.NAME,
        activity_type=lists.TYPE,
        inputs=json.elements_at("inputs"),
        outputs=json.elements_at("outputs"),
    )
    io_references = f"concat({_references_expr('own.inputs', 'Input')}, {_references_expr('own.outputs', 'Output')})"
    candidates = lists.prefilter_by_keys("search.found", "inputs", "outputs")
    references = flat_map(candidates, "a", let("own", activity_struct, io_references))
    dataset_index = build_resource_index(
        DATASETS, linked_service=DATASET_SERVICE.or_empty()
    )
    row_number_expr = f"""row_number() OVER (
        PARTITION BY template_id, workflow, {fold("r.activity")}, r.direction ORDER BY position)"""
    row_struct = struct(workflow="search.workflow", position="position", r="r")
    rows_expr = flat_map(
        "searches", "search", f"transform({references}, (r, position) -> {row_struct})"
    )
    return (
        with_searches(templates)
        .selectExpr(
            "template_id", f"inline({let('datasets', dataset_index, rows_expr)})"
        )
        .selectExpr(
            *WORKFLOW_KEY,
            "r.activity",
            "r.direction",
            *alias_expressions(reference_no=row_number_expr),
            "r.* EXCEPT (activity, direction)",
        )
    )


def activity_policies(templates: DataFrame) -> DataFrame:
    """Return timeout, retry, secure I/O and staging settings of activities with a literal retry count.

    Each workflow's activities are deduplicated by normalized name, keeping the path that sorts first.
    """
    policy_struct = json.read(
        "a.node",
        name_key=fold("a.activity"),
        activity_path="a.activity_path",
        activity="a.activity",
        activity_type="a.activity_type",
        timeout=json.scalar_at("policy.timeout"),
        retry=json.int_at("policy.retry"),
        retry_interval_seconds=json.int_at("policy.retryIntervalInSeconds"),
        secure_output=json.boolean_at("policy.secureOutput"),
        secure_input=json.boolean_at("policy.secureInput"),
        data_integration_units=json.int_at("typeProperties.dataIntegrationUnits"),
        enable_staging=json.boolean_at("typeProperties.enableStaging"),
    )
    retry_policies = (
        f"filter(transform(tree, a -> {policy_struct}), p -> p.retry IS NOT NULL)"
    )
    deduplicated = deduplicate_consecutive(
        f"sort_array({retry_policies})", lambda p: f"{p}.name_key"
    )
    return (
        activity_trees(templates)
        .selectExpr(*WORKFLOW_KEY, f"inline({deduplicated})")
        .drop("name_key", "activity_path")
    )


def foreach_loops(templates: DataFrame) -> DataFrame:
    """Return the top-level ForEach activities with their ``items`` expression and batch count."""
    loop_struct = json.read(
        "a.node",
        activity_no="a.activity_no",
        activity="a.activity",
        activity_type="a.activity_type",
        items_value=json.scalar_at("typeProperties.items.value"),
        items_type=json.scalar_at("typeProperties.items.type"),
        batch_count=json.int_at("typeProperties.batchCount"),
    )
    return _extract_top_level_rows(
        templates,
        lambda activities: f"transform({lists.filter_by_type(activities, 'ForEach')}, a -> {loop_struct})",
    )


def copy_attributes(templates: DataFrame) -> DataFrame:
    """Flatten the settings of top-level Copy activities into dotted paths and values."""
    return _extract_top_level_rows(templates, _copy_attributes_from_activities)


def copy_attributes_expr(workflow: str) -> str:
    """Build an array expression of one workflow's ``(activity, attribute, attribute_value)`` rows.

    Array values are not flattened, and empty arrays become null. Rows are deduplicated by
    activity name and path, keeping the maximum value.
    """
    return _copy_attributes_from_activities(lists.top_level(workflow))


def _extract_top_level_rows(
    templates: DataFrame, build_rows_expr: Callable[[str], str]
) -> DataFrame:
    """Extract rows from each workflow's top-level activities, reusing staged trees to skip parsing."""
    if "trees" in templates.columns:
        rows_expr = build_rows_expr("filter(tree, a -> a.tree_level = 1)")
        return activity_trees(templates).selectExpr(
            *WORKFLOW_KEY, f"inline({rows_expr})"
        )
    rows_expr = build_rows_expr(lists.top_level("resource"))
    return resources(templates, WORKFLOWS).selectExpr(
        *_WORKFLOW_KEY_EXPRS, f"inline({rows_expr})"
    )


def _copy_attributes_from_activities(activities: str) -> str:
    attribute_struct = struct(
        activity="a.activity",
        attribute="leaf.path",
        attribute_value=let("found", json.value("leaf.node"), "nullif(found, '[]')"),
    )
    attributes = flat_map(
        lists.filter_by_type(activities, "Copy"),
        "a",
        f"transform({json.flatten_object('a.node')}, leaf -> {attribute_struct})",
    )
    return deduplicate_consecutive(
        f"sort_array({attributes}, false)",
        lambda a: f"array({a}.attribute, {a}.activity)",
    )


def _references_expr(nodes: str, direction: str) -> str:
    reference_name = json.scalar_at("referenceName")
    dataset = reference_name.then(lambda name: lookup("datasets", reference_key(name)))
    reference_struct = json.read(
        "node",
        activity="own.activity",
        direction=literal(direction),
        json_level="a.json_level",
        activity_type="own.activity_type",
        reference_name=reference_name,
        reference_type=json.scalar_at("type"),
        linked_service=dataset.then(lambda entry: f"{entry}.linked_service"),
        reference_json=json.fragment("node"),
    )
    return f"transform({nodes}, (node, i) -> {reference_struct})"
