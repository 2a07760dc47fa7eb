"""Resolve parameterized datasets to their physical tables.

Values propagate from a stage's parameter file into the template, from a trigger into a workflow,
through its nested workflow calls and loops, and finally into a dataset. A *run* is a workflow
with one set of argument values.

Calls never cross templates. Each template is therefore reduced once to an outline of its calls and
dataset uses, and for each stage all runs are expanded within that row, regardless of call depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import (
    distinct_by,
    deduplicate_consecutive,
    flat_map,
    lookup,
)
from templatelens.functions.settings import (
    DATASET_PREFIX,
    GLOBAL_PREFIX,
    PARAMETER_PREFIX,
    VARIABLE_PREFIX,
    bind,
    evaluate,
    is_dynamic,
    loop_scopes,
    unwrapped,
)
from templatelens.functions.sql import let, literal, alias_expressions, struct, unpack
from templatelens.functions.text import fold, matches, reference_key
from templatelens.operators.row_graphs import components_and_reachability
from templatelens.session import stage
from templatelens.templates import activity_lists as lists
from templatelens.templates import triggers
from templatelens.templates.dependencies import CALLED_WORKFLOW
from templatelens.templates.documents import (
    DATAFLOWS,
    DATASETS,
    GLOBAL_PARAMETERS,
    TRIGGERS,
    WORKFLOWS,
    build_resource_index,
    of_kind,
)
from templatelens.templates.stages import build_root_scopes

# Dataset access mode (read or write) for each type of data flow step.
_STEP_ACCESS = {"sources": "read", "transformations": "read", "sinks": "write"}
_DEPLOYMENT_KEY = ["factory_id", "stage_name"]
_RUN_SCOPE = "concat(run.arguments, defaults[run.place])"
_SETTINGS_TYPE = "array<struct<name: string, setting: string>>"
_EMPTY_SETTINGS = f"CAST(array() AS {_SETTINGS_TYPE})"
_EMPTY_ITERATIONS = f"""CAST(array() AS array<struct<trigger_name: string, place: int, path: array<int>,
    passed: {_SETTINGS_TYPE}, scope: array<struct<key: string, value: string>>>>)"""


def resolve_targets(
    current_templates: DataFrame, parameter_files: DataFrame
) -> DataFrame:
    """Resolve the target of each table dataset use per stage and trigger, with case-folded names.

    Arguments propagate along every acyclic call path, and all branches are assumed to run. A
    workflow unreachable from any trigger starts without arguments, with a null ``trigger_name``.
    ``status`` is ``literal`` if the dataset hardcodes its table, ``resolved`` if the propagated
    values determine it, and ``unresolved`` if a value is known only at run time. A known schema
    or table is reported regardless of status.
    """
    # Outlines are so small that adaptive execution would coalesce run expansion into a few tasks.
    num_partitions = int(
        current_templates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    outlines = stage(_build_outlines(current_templates))
    deployments = outlines.join(
        build_root_scopes(current_templates, parameter_files), "factory_id"
    )
    workflow_bindings = f"{bind(PARAMETER_PREFIX, 'w.declared', 'shared')}, {bind(VARIABLE_PREFIX, 'w.known', 'shared')}"
    initial_run = struct(
        trigger_name="start.trigger_name",
        place="start.target",
        arguments=_resolve_arguments("start.passed", "shared"),
        path="array(start.target)",
    )
    runs_df = _derive_columns(
        deployments.repartition(num_partitions, *_DEPLOYMENT_KEY),
        shared=f"concat({bind(GLOBAL_PREFIX, 'globals', 'roots')}, roots)",
        defaults=f"transform(workflows, w -> concat({workflow_bindings}, shared))",
        first_runs=f"transform(starts, start -> {initial_run})",
        runs=_expand_runs(),
    )
    return _explode_targets(runs_df).distinct()


def _derive_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns sequentially, evaluating each expression only once."""
    for name, expression in columns.items():
        df = df.selectExpr("*", unpack(struct(**{name: expression})))
    return df


def _expand_runs() -> str:
    """Build SQL that finds all runs reachable from ``first_runs`` by breadth-first search.

    Each level takes two ``aggregate`` steps: from the frontier (``newest``) to the loop iterations
    of its calls (``turns``), and from those to the child runs. A run's ``path`` tracks only the
    visited workflows that it could still reach again. Outside of cycles, runs with equal arguments
    are therefore deduplicated, however many paths lead to them.
    """
    same_component = "graph[call.target].component = graph[run.place].component"
    iteration = struct(
        trigger_name="run.trigger_name",
        place="call.target",
        path=f"sort_array(array_append(IF({same_component}, run.path, array()), call.target))",
        passed="call.passed",
        scope="scope",
    )
    child_run = struct(
        trigger_name="turn.trigger_name",
        place="turn.place",
        arguments=_resolve_arguments("turn.passed", "turn.scope"),
        path="turn.path",
    )
    calls = "filter(workflows[run.place].calls, call -> NOT array_contains(run.path, call.target))"
    iterations = (
        f"transform({loop_scopes('call.loops', _RUN_SCOPE)}, scope -> {iteration})"
    )
    initial_state = struct(
        found="slice(first_runs, 1, 0)", newest="first_runs", turns=_EMPTY_ITERATIONS
    )
    next_state = struct(
        found="concat(walk.found, walk.newest)",
        newest=_sorted_distinct(f"transform(walk.turns, turn -> {child_run})"),
        turns=flat_map("walk.newest", "run", flat_map(calls, "call", iterations)),
    )
    next_state = f"IF(size(walk.newest) + size(walk.turns) = 0, walk, {next_state})"
    return f"aggregate(sequence(0, 2 * size(graph)), {initial_state}, (walk, n) -> {next_state}).found"


def _explode_targets(runs_df: DataFrame) -> DataFrame:
    """Explode ``runs`` into one target row per run, dataset use and loop iteration."""
    run = struct(
        trigger_name="run.trigger_name",
        workflow="workflows[run.place].name",
        uses="workflows[run.place].uses",
        run_scope=_RUN_SCOPE,
    )
    runs_with_datasets = _sorted_distinct(
        "filter(runs, run -> size(workflows[run.place].uses) > 0)"
    )
    iterations_df = (
        runs_df.selectExpr(
            "*", f"inline(transform({runs_with_datasets}, run -> {run}))"
        )
        .selectExpr("*", "inline(uses)")
        .selectExpr("*", f"explode({loop_scopes('loops', 'run_scope')}) AS scope")
    )
    # Data flow steps cannot access the calling workflow's parameters, variables or loop items.
    argument_bindings = bind(DATASET_PREFIX, "passed", "IF(is_step, roots, scope)")
    resolved_name = let("found", evaluate("setting", "own"), fold(json.scalar("found")))
    status = """CASE
        WHEN names[1] IS NULL OR names[0] IS NULL AND has_schema THEN 'unresolved'
        WHEN is_dynamic THEN 'resolved' ELSE 'literal' END"""
    return _derive_columns(
        iterations_df,
        own=f"concat({argument_bindings}, {bind(DATASET_PREFIX, 'declared', 'shared')}, shared)",
        names=f"transform(settings, setting -> {resolved_name})",
    ).selectExpr(
        *_DEPLOYMENT_KEY,
        "trigger_name",
        "workflow",
        "activity",
        "access",
        "dataset",
        *alias_expressions(
            target_schema="names[0]", target_table="names[1]", status=status
        ),
    )


def _resolve_arguments(arguments: str, scope: str) -> str:
    """Build SQL that resolves arguments to parameter values, sorted so that runs are comparable."""
    return distinct_by(
        bind(PARAMETER_PREFIX, arguments, scope), lambda entry: f"{entry}.key"
    )


def _sorted_distinct(items: str) -> str:
    return deduplicate_consecutive(f"sort_array({items})", str)


def _build_outlines(current_templates: DataFrame) -> DataFrame:
    """Extract each template's ``workflows``, call ``graph``, ``starts`` and ``globals``."""
    entry_point = json.read(
        "node",
        trigger_name=fold("r.resource_name"),
        target=triggers.STARTED_WORKFLOW.then(_workflow_position),
        passed=_settings_at("parameters"),
    )
    entry_points = f"transform({json.read_field('r.resource', triggers.WORKFLOW_REFERENCES)}, node -> {entry_point})"
    global_settings = json.read_field("r.resource", _settings_at("properties", "value"))
    step_fields = {
        key: json.elements_at(f"properties.typeProperties.{key}")
        for key in _STEP_ACCESS
    }
    workflows = of_kind(WORKFLOWS)
    template_context = struct(
        keys=f"transform({workflows}, r -> {fold('r.resource_name')})",
        datasets=_build_dataset_index(),
        flows=build_resource_index(DATAFLOWS, **step_fields),
        nested=f"transform({workflows}, r -> {lists.flatten_activities('r.resource')})",
        globals=flat_map(of_kind(GLOBAL_PARAMETERS), "r", global_settings),
    )
    outlines = _derive_columns(
        current_templates.selectExpr("*", unpack(template_context)),
        activities=f"transform(nested, own -> transform(own, a -> {_activity_expr()}))",
        workflows=f"zip_with({workflows}, activities, (r, activities) -> {_workflow_expr()})",
        triggered=f"filter({flat_map(of_kind(TRIGGERS), 'r', entry_points)}, start -> start.target >= 0)",
    )
    adjacency = F.expr("transform(workflows, w -> w.calls.target)")
    manual_starts = struct(
        trigger_name="string(NULL)", target="place", passed=_EMPTY_SETTINGS
    )
    manual_starts = f"array_compact(transform(graph, (w, place) -> IF(w.is_reached, NULL, {manual_starts})))"
    return outlines.withColumn(
        "graph", components_and_reachability(adjacency, F.col("triggered.target"))
    ).selectExpr(
        "factory_id",
        "workflows",
        "graph",
        "globals",
        f"concat(triggered, {manual_starts}) AS starts",
    )


def _workflow_position(workflow: str) -> str:
    """Build SQL for the named workflow's index in ``keys``; negative or null if not found."""
    return f"int(array_position(keys, {reference_key(workflow)})) - 1"


def _build_dataset_index() -> str:
    paths = ("properties.typeProperties.schema", "properties.typeProperties.table")
    settings = json.Field(
        paths, lambda *nodes: f"array({', '.join(map(unwrapped, nodes))})"
    )
    return build_resource_index(
        DATASETS,
        dataset=fold("r.resource_name"),
        declared=_defaults_at("properties.parameters"),
        settings=settings,
        is_dynamic=settings.then(
            lambda values: f"exists({values}, s -> {is_dynamic(json.scalar('s'))})"
        ),
        has_schema=json.node_at(paths[0]).then(lambda node: f"{node} IS NOT NULL"),
        has_table=json.node_at(paths[1]).then(lambda node: f"{node} IS NOT NULL"),
    )


def _activity_expr() -> str:
    """Build SQL for the assignment, call, datasets and enclosing loops of activity ``a``."""
    loop_depth = (
        f"size(a.loops) - int(({matches('a.activity_type', 'ForEach')}) IS TRUE)"
    )
    return json.read(
        "a.node",
        activity=fold("coalesce(a.activity, '')"),
        loops=f"transform(slice(a.loops, 1, {loop_depth}), items -> {unwrapped('items')})",
        variable=json.scalar_at("typeProperties.variableName").then(fold),
        assigned=json.node_at("typeProperties.value").then(
            lambda node: f"IF({matches('a.activity_type', 'SetVariable')}, {unwrapped(node)}, NULL)"
        ),
        is_call=matches("a.activity_type", "ExecutePipeline"),
        target=CALLED_WORKFLOW.then(_workflow_position),
        passed=_settings_at("typeProperties.parameters"),
        inputs=json.elements_at("inputs"),
        outputs=json.elements_at("outputs"),
        looked_up=json.node_at("typeProperties.dataset"),
        flow=json.scalar_at("typeProperties.dataflow.referenceName").then(
            lambda name: lookup("flows", reference_key(name))
        ),
    )


def _workflow_expr() -> str:
    """Build SQL for workflow ``r``: ``declared`` parameters, ``known`` variables, calls and uses."""
    calls = "filter(activities, a -> a.is_call AND a.target >= 0)"
    return json.read(
        "r.resource",
        name=fold("r.resource_name"),
        declared=_defaults_at("properties.parameters"),
        known=_defaults_at("properties.variables").then(_known_variables),
        calls=f"transform({calls}, a -> struct(a.loops, a.target, a.passed))",
        uses=flat_map("activities", "a", _dataset_uses()),
    )


def _known_variables(defaults: str) -> str:
    """Build SQL for variable values, known only if never assigned or assigned once to a literal."""
    setters = "filter(activities, a -> a.variable IS NOT NULL)"
    is_constant = f"""size(filter(setters, other -> other.variable = a.variable)) = 1
        AND {is_dynamic(json.scalar("a.assigned"))} IS NOT TRUE"""
    assignment = struct(
        name="a.variable", setting=f"IF({is_constant}, a.assigned, NULL)"
    )
    assignments = let("setters", setters, f"transform(setters, a -> {assignment})")
    return f"concat({assignments}, {defaults})"


def _dataset_uses() -> str:
    """Build SQL for the table datasets activity ``a`` references directly or via data flow steps."""

    def build_references(nodes: str, access: str, is_step: bool = False) -> str:
        reference = (
            json.read_field("node", json.node_at("dataset")) if is_step else "node"
        )
        reference_struct = struct(
            access=literal(access), is_step=str(is_step), reference=reference
        )
        return f"transform(coalesce({nodes}, array()), node -> {reference_struct})"

    references = [
        build_references("array_compact(array_append(a.inputs, a.looked_up))", "read"),
        build_references("a.outputs", "write"),
        *(
            build_references(f"a.flow.{key}", access, is_step=True)
            for key, access in _STEP_ACCESS.items()
        ),
    ]
    use = json.read(
        "m.reference",
        activity="a.activity",
        loops="a.loops",
        access="m.access",
        is_step="m.is_step",
        target=json.scalar_at("referenceName").then(
            lambda name: lookup("datasets", reference_key(name))
        ),
        passed=_settings_at("parameters"),
    )
    uses = f"filter(transform(concat({', '.join(references)}), m -> {use}), u -> u.target.has_table)"
    use_fields = (
        f"u.{field}" for field in ("activity", "loops", "access", "is_step", "passed")
    )
    dataset_fields = ("dataset", "declared", "settings", "is_dynamic", "has_schema")
    fields = ", ".join(
        [*use_fields, *(f"u.target.{field}" for field in dataset_fields)]
    )
    return f"transform({uses}, u -> struct({fields}))"


def _defaults_at(path: str) -> json.Field:
    return _settings_at(path, "defaultValue")


def _settings_at(path: str, value_key: str | None = None) -> json.Field:
    """Read members as ``(name, setting)``; declarations nest their setting under ``value_key``."""
    node = (
        json.read_field("member.value", json.node_at(value_key))
        if value_key
        else "member.value"
    )
    setting = struct(name="member.key", setting=let("given", node, unwrapped("given")))
    return json.members_at(path).then(
        lambda members: f"transform({members}, member -> {setting})"
    )
