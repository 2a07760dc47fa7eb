"""Resource dependency analysis for each factory's current template."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import flat_map
from templatelens.functions.sql import literals, alias_expressions, struct
from templatelens.functions.text import fold, fold_columns, matches, reference_key
from templatelens.operators.row_graphs import assign_layers, find_reachable_nodes
from templatelens.session import stage
from templatelens.templates import activity_lists as lists
from templatelens.templates import triggers
from templatelens.templates.documents import (
    DATAFLOWS,
    DATASETS,
    LINKED_SERVICES,
    RUNTIMES,
    TRIGGERS,
    WORKFLOWS,
    dependencies,
    get_latest_per_factory,
    of_kind,
    resource_key,
    resources,
)

CALLED_WORKFLOW = json.scalar_at("typeProperties.pipeline.referenceName")

_REMOVABLE_KINDS = (WORKFLOWS, DATAFLOWS, DATASETS, LINKED_SERVICES, RUNTIMES)


def dependency_closure(latest_templates: DataFrame) -> DataFrame:
    """Return each resource's direct and transitive dependencies, with the shortest path length.

    A resource in a cycle depends on itself.
    """
    searches_expr = (
        f"transform(nodes, n -> {struct(starts='n.links', label='n.label')})"
    )
    graphs = _build_dependency_graphs(latest_templates).selectExpr(
        "*", *alias_expressions(searches=searches_expr)
    )
    return find_reachable_nodes(graphs).selectExpr(
        "graph_id AS factory_id",
        "search.*",
        *alias_expressions(
            needed_kind="node.resource_kind",
            needed_name="node.resource_name",
            hops="hops + 1",
        ),
    )


def deployment_waves(latest_templates: DataFrame) -> DataFrame:
    """Assign each resource its earliest deployment wave; a cycle blocks all its dependents."""
    return assign_layers(_build_dependency_graphs(latest_templates)).selectExpr(
        "graph_id AS factory_id",
        "node.*",
        *alias_expressions(
            needed_count="link_count", wave="layer", is_blocked="layer IS NULL"
        ),
    )


def unused_resources(latest_templates: DataFrame) -> DataFrame:
    """Return the resources that no started trigger depends on, with the reason.

    Four graph searches run from progressively larger sets of start nodes. The first search to reach
    a resource determines its reason.
    """
    trigger_state = json.read_field("r.resource", triggers.STATE)
    started_triggers = (
        f"filter({of_kind(TRIGGERS)}, r -> {matches(trigger_state, triggers.STARTED)})"
    )
    start_keys_by_reason = {
        "in_use": _keys(started_triggers),
        "stopped_trigger": _keys(of_kind(TRIGGERS)),
        "unreachable": flat_map("nodes", "n", "array_remove(n.links, n.key)"),
        "unreferenced": "nodes.key",
    }
    searches = ", ".join(
        struct(starts=keys, label=str(rank))
        for rank, keys in enumerate(start_keys_by_reason.values())
    )
    return (
        find_reachable_nodes(
            _build_dependency_graphs(latest_templates).selectExpr(
                "*", f"array({searches}) AS searches"
            )
        )
        .selectExpr("graph_id AS factory_id", "node.*", "search")
        .filter(f"resource_kind IN ({literals(_REMOVABLE_KINDS)})")
        .groupBy("factory_id", "resource_kind", "resource_name")
        .agg(F.expr(f"array({literals(start_keys_by_reason)})[min(search)] AS reason"))
        .filter("reason <> 'in_use'")
    )


def trigger_reach(latest_templates: DataFrame) -> DataFrame:
    """Return the workflows each trigger runs directly or indirectly, with the minimum call depth."""

    def to_reference_keys(names: str) -> str:
        return f"transform({names}, name -> {reference_key('name')})"

    call_activities = lists.filter_by_type(
        lists.flatten_activities("r.resource"), "ExecutePipeline"
    )
    called_workflows = f"transform({call_activities}, a -> {json.read_field('a.node', CALLED_WORKFLOW)})"
    node_expr = struct(
        key=fold("r.resource_name"),
        links=to_reference_keys(called_workflows),
        label="r.resource_name",
    )
    search_expr = json.read(
        "r.resource",
        starts=triggers.started_workflows().then(to_reference_keys),
        label=triggers.STATE.then(
            lambda state: struct(name="r.resource_name", state=state)
        ),
    )
    graphs = latest_templates.selectExpr(
        *alias_expressions(
            graph_id="factory_id",
            nodes=f"transform({of_kind(WORKFLOWS)}, r -> {node_expr})",
            searches=f"transform({of_kind(TRIGGERS)}, r -> {search_expr})",
        )
    )
    return find_reachable_nodes(graphs).selectExpr(
        *alias_expressions(
            factory_id="graph_id",
            trigger_name="search.name",
            workflow="node",
            call_depth="hops",
            runtime_state="search.state",
        )
    )


def dangling_references(templates: DataFrame) -> DataFrame:
    """Return dependencies missing from current templates, with the last template that had each."""
    summary_expr = json.read(
        "r.resource",
        resource_kind="r.resource_kind",
        resource_name=fold("r.resource_name"),
        needs=dependencies(),
    )
    summaries = stage(
        templates.selectExpr(
            "factory_id",
            "template_id",
            f"transform(resources, r -> {summary_expr}) AS resources",
        )
    )
    join_keys = ["factory_id", "dependency_kind", "dependency_name"]
    last_seen = (
        resources(summaries)
        .filter("resource_name <> ''")
        .groupBy("factory_id", "resource_kind", "resource_name")
        .agg(F.max("template_id"))
        .toDF(*join_keys, "last_seen_template_id")
    )
    source_columns = ["factory_id", "resource_kind", "resource_name"]
    return (
        resources(get_latest_per_factory(summaries))
        .selectExpr(*source_columns, "template_id", "inline(needs)")
        .selectExpr(
            *source_columns,
            "template_id",
            *fold_columns("dependency_kind", "dependency_name"),
        )
        .join(last_seen, join_keys, "left")
        .filter("NOT (last_seen_template_id <=> template_id)")
        .select(
            *source_columns,
            "dependency_kind",
            "dependency_name",
            "last_seen_template_id",
        )
    )


def _keys(resource_array: str) -> str:
    return f"transform({resource_array}, r -> {resource_key('r.resource_kind', 'r.resource_name')})"


def _build_dependency_graphs(latest_templates: DataFrame) -> DataFrame:
    def to_dependency_keys(dependency_array: str) -> str:
        key_expr = resource_key("d.dependency_kind", "d.dependency_name")
        return f"transform(filter({dependency_array}, d -> rtrim(d.dependency_name) <> ''), d -> {key_expr})"

    node_expr = json.read(
        "r.resource",
        key=resource_key("r.resource_kind", "r.resource_name"),
        links=dependencies().then(to_dependency_keys),
        label=struct(
            resource_kind="r.resource_kind", resource_name=fold("r.resource_name")
        ),
    )
    return latest_templates.selectExpr(
        "*",
        "factory_id AS graph_id",
        f"transform(resources, r -> {node_expr}) AS nodes",
    )
