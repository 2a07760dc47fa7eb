"""Four ways to enumerate a workflow's activities, as SQL array expressions over its JSON node.

* :func:`tree` traverses the control flow shown in reports: loops, conditions and switch cases,
  three levels deep.
* :func:`flatten_activities` traverses every container type to any depth, for checks and lineage.
* :func:`flatten_in_document_order` returns the same activities along with their positions.
* :func:`find_activities_by_key` assumes no schema and finds every array named ``activities``.
"""

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import collect_descendants, flat_map
from templatelens.functions.sql import let, literal, literals, struct
from templatelens.functions.text import fold, matches, name_order

TREE_LEVELS = 3

NAME = json.scalar_at("name").or_empty()
TYPE = json.scalar_at("type")

_NULL_STRING = "CAST(NULL AS STRING)"
_ANCESTOR_TYPE = """struct<activity_no: int, activity: string, activity_type: string,
    child_count: int, test_value: string>"""

# Keys under an activity's typeProperties that contain nested activities, excluding switch cases.
_CONTAINER_KEYS = (
    "activities",
    "ifTrueActivities",
    "ifFalseActivities",
    "defaultActivities",
)


def top_level(workflow: str) -> str:
    """Return the top-level activities as ``(activity_no, activity, activity_type, node)``."""
    activity_struct = json.read(
        "node", activity_no="i + 1", activity=NAME, activity_type=TYPE, node="node"
    )
    return f"transform({_top_level_nodes(workflow)}, (node, i) -> {activity_struct})"


def filter_by_type(activities: str, *types: str) -> str:
    """Keep the activities whose type matches one of ``types``."""
    return f"filter({activities}, a -> {matches('a.activity_type', *types)})"


def prefilter_by_keys(activities: str, *keys: str) -> str:
    """Keep the activities that may contain one of ``keys`` at any depth, without parsing them."""
    return f"filter({activities}, a -> {json.may_contain_keys('a.node', *keys)})"


def tree(workflow: str) -> str:
    """Return the activities at levels 1 to 3, each with its tree position and JSON ``node``.

    ``ancestors[n]`` describes the ancestor at level ``n``. Level 0 is the workflow itself, with a
    null name and type.
    """
    root = struct(
        activity_path=_NULL_STRING,
        tree_level="0",
        activity_no="0",
        activity=_NULL_STRING,
        activity_type=_NULL_STRING,
        if_branch=_NULL_STRING,
        switch_value=_NULL_STRING,
        test_value=_NULL_STRING,
        test_type=_NULL_STRING,
        ancestors=f"CAST(array() AS array<{_ANCESTOR_TYPE}>)",
        node=_NULL_STRING,
        children=_branch_expr(_top_level_nodes(workflow)),
    )
    normalized_type = fold("own.type")
    parent_struct = as_ancestor("parent", child_count="size(parent.children)")
    fields = dict(
        activity_path="concat_ws('.', parent.activity_path, i + 1)",
        tree_level="parent.tree_level + 1",
        activity_no="i + 1",
        activity="own.name",
        activity_type="own.type",
        if_branch="child.if_branch",
        switch_value="child.switch_value",
        test_value=f"CASE {normalized_type} WHEN 'ifcondition' THEN own.if_value"
        " WHEN 'switch' THEN own.on_value END",
        test_type=f"CASE {normalized_type} WHEN 'ifcondition' THEN own.if_type"
        " WHEN 'switch' THEN own.on_type END",
        ancestors=f"array_append(parent.ancestors, {parent_struct})",
        node="child.node",
    )
    activity_struct = let(
        "own",
        _control_flow_expr("child.node"),
        struct(**fields, children=_children_expr()),
    )
    children = f"transform(parent.children, (child, i) -> {activity_struct})"
    descendants = collect_descendants(
        root, "parent", children, max_levels=TREE_LEVELS + 1
    )
    output_struct = struct(
        **{name: f"a.{name}" for name in fields}, child_count="size(a.children)"
    )
    return f"transform({descendants}, a -> {output_struct})"


def as_ancestor(activity: str, child_count: str) -> str:
    """Convert a :func:`tree` element to the struct stored in its descendants' ``ancestors``."""
    return struct(
        activity_no=f"{activity}.activity_no",
        activity=f"{activity}.activity",
        activity_type=f"{activity}.activity_type",
        child_count=child_count,
        test_value=f"{activity}.test_value",
    )


def flatten_activities(workflow: str) -> str:
    """Return activities at any depth as ``(activity, activity_type, nesting_level, node, loops)``.

    A missing name stays null. ``loops`` holds the ``items`` node of every enclosing loop,
    outermost first, including the activity itself if it is a loop.
    """
    root = struct(
        activity=_NULL_STRING,
        activity_type=_NULL_STRING,
        nesting_level="0",
        node=_NULL_STRING,
        loops="CAST(array() AS array<string>)",
        children=_top_level_nodes(workflow),
    )
    parsed_child = json.read(
        "child",
        name=json.scalar_at("name"),
        type=TYPE,
        items=json.node_at("typeProperties.items"),
        cases=json.elements_at("typeProperties.cases"),
        **{key: json.elements_at(f"typeProperties.{key}") for key in _CONTAINER_KEYS},
    )
    is_loop = matches("own.type", "ForEach")
    case_activities = flat_map(
        "own.cases", "c", json.read_field("c", json.elements_at("activities"))
    )
    activity_struct = struct(
        activity="own.name",
        activity_type="own.type",
        nesting_level="parent.nesting_level + 1",
        node="child",
        loops=f"concat(parent.loops, IF({is_loop}, array(own.items), array()))",
        children=f"concat({', '.join(f'own.{key}' for key in _CONTAINER_KEYS)}, {case_activities})",
    )
    children = f"transform(parent.children, child -> {let('own', parsed_child, activity_struct)})"
    return collect_descendants(root, "parent", children)


def flatten_in_document_order(workflow: str) -> str:
    """Return all activities in preorder as ``(path, list_no, list_key, has_children, node)``.

    ``path`` holds the 1-based positions of the ancestors and the activity, counted across all of
    each parent's child lists. ``list_no`` is the list's index within its parent, and ``list_key``
    is its JSON key.
    """

    def build_list_struct(key: str, nodes: str) -> str:
        return struct(list_key=key, nodes=nodes)

    case_list = build_list_struct(
        "'activities'", json.read_field("branch", json.elements_at("activities"))
    )
    child_lists = f"""CASE
        WHEN setting.key IN ({literals(_CONTAINER_KEYS)})
            THEN array({build_list_struct("setting.key", json.elements("setting.value"))})
        WHEN setting.key = 'cases'
            THEN transform({json.elements("setting.value")}, branch -> {case_list})
        ELSE array() END"""
    type_properties = json.read_field("child.node", json.members_at("typeProperties"))
    root = struct(
        path="CAST(array() AS array<int>)",
        list_no="0",
        list_key=_NULL_STRING,
        node=_NULL_STRING,
        lists=f"array({build_list_struct(literal('activities'), _top_level_nodes(workflow))})",
    )
    activity_struct = struct(
        path="array_append(parent.path, i + 1)",
        list_no="child.list_no",
        list_key="child.list_key",
        node="child.node",
        lists=flat_map(type_properties, "setting", child_lists),
    )
    child_struct = struct(list_no="n", list_key="held.list_key", node="node")
    list_children = f"transform(held.nodes, node -> {child_struct})"
    children = f"flatten(transform(parent.lists, (held, n) -> {list_children}))"
    descendants = collect_descendants(
        root, "parent", f"transform({children}, (child, i) -> {activity_struct})"
    )
    output_struct = struct(
        **{field: f"found.{field}" for field in ("path", "list_no", "list_key")},
        has_children="exists(found.lists, held -> size(held.nodes) > 0)",
        node="found.node",
    )
    return f"sort_array(transform({descendants}, found -> {output_struct}))"


def without_children(activity: str) -> str:
    """Return an activity's JSON node with each nested activity list replaced by an empty array."""

    def rewrite_object(node: str, member: str, when_clauses: str) -> str:
        member_struct = struct(
            key=f"{member}.key", value=f"CASE {when_clauses} ELSE {member}.value END"
        )
        rebuilt = json.from_members(
            f"transform({json.members(node)}, {member} -> {member_struct})"
        )
        return f"IF({json.is_object(node)}, {rebuilt}, {node})"

    def build_clear_clause(member: str, *keys: str) -> str:
        is_list = (
            f"{member}.key IN ({literals(keys)}) AND {json.is_array(f'{member}.value')}"
        )
        return f"WHEN {is_list} THEN '[]'"

    branch = rewrite_object("branch", "part", build_clear_clause("part", "activities"))
    branches = json.from_elements(
        f"transform({json.elements('setting.value')}, branch -> {branch})"
    )
    switch_clause = f"WHEN setting.key = 'cases' AND {json.is_array('setting.value')} THEN {branches}"
    container_clause = build_clear_clause("setting", *_CONTAINER_KEYS)
    type_properties = rewrite_object(
        "own.value", "setting", f"{container_clause} {switch_clause}"
    )
    return rewrite_object(
        activity, "own", f"WHEN own.key = 'typeProperties' THEN {type_properties}"
    )


def find_activities_by_key(workflow: str) -> str:
    """Return the elements of every ``activities`` array as ``(json_level, node)``, shallowest first.

    ``json_level`` is the depth of the object containing the array, relative to the workflow.
    """
    arrays = json.find_arrays(workflow, "activities")
    activity_struct = struct(json_level="found.depth", node="node")
    activities = f"transform({json.elements('found.node')}, node -> {activity_struct})"
    return flat_map(arrays, "found", activities)


def _top_level_nodes(workflow: str) -> str:
    return json.read_field(workflow, json.elements_at("properties.activities"))


def _control_flow_expr(node: str) -> str:
    """Extract an activity's name, type and any loop, condition or switch properties."""
    return json.read(
        node,
        name=NAME,
        type=TYPE,
        if_value=json.scalar_at("typeProperties.expression.value"),
        if_type=json.scalar_at("typeProperties.expression.type"),
        on_value=json.scalar_at("typeProperties.on.value"),
        on_type=json.scalar_at("typeProperties.on.type"),
        body=json.elements_at("typeProperties.activities"),
        if_false=json.elements_at("typeProperties.ifFalseActivities"),
        if_true=json.elements_at("typeProperties.ifTrueActivities"),
        cases=json.elements_at("typeProperties.cases"),
    )


def _children_expr() -> str:
    """Return the children of the activity ``own`` based on its type, or none at the depth limit."""
    normalized_type = fold("own.type")
    return f"""CASE
        WHEN parent.tree_level + 1 = {TREE_LEVELS} THEN array()
        WHEN {normalized_type} = 'foreach' THEN {_branch_expr("own.body")}
        WHEN {normalized_type} = 'ifcondition' THEN concat(
            {_branch_expr("own.if_false", if_branch=literal("False"))},
            {_branch_expr("own.if_true", if_branch=literal("True"))})
        WHEN {normalized_type} = 'switch' THEN {_case_branches_expr("own.cases")}
        ELSE array() END"""


def _branch_expr(
    nodes: str, if_branch: str = _NULL_STRING, switch_value: str = _NULL_STRING
) -> str:
    child_struct = struct(node="node", if_branch=if_branch, switch_value=switch_value)
    return f"transform({nodes}, node -> {child_struct})"


def _case_branches_expr(cases: str) -> str:
    case_struct = json.read(
        "node",
        value=json.scalar_at("value").then(name_order),
        position="position",
        activities=json.elements_at("activities"),
    )
    sorted_cases = f"sort_array(transform({cases}, (node, position) -> {case_struct}))"
    return flat_map(
        sorted_cases, "c", _branch_expr("c.activities", switch_value="c.value.exact")
    )
