"""Compute worst-case activity start times and the critical path of each workflow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.sql import let, literal, alias_expressions, struct
from templatelens.functions.text import reference_key
from templatelens.operators.critical_paths import schedule_column
from templatelens.templates import activity_lists as lists
from templatelens.templates.documents import WORKFLOWS, resources

_WORKFLOW_KEY = ["factory_id", "workflow"]
_TIMEOUT_PATTERN = r"\A(?:([0-9]++)\.)?([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
_SECONDS_PER_PART = (86_400, 3600, 60, 1)


def extract_workflow_activities(current_templates: DataFrame) -> DataFrame:
    """Return each workflow's ``activities`` at any depth, with their dependencies and durations."""
    dependency_struct = json.read(
        "entry",
        depends_on=json.scalar_at("activity"),
        conditions=json.elements_at("dependencyConditions").then(
            lambda nodes: f"array_compact(transform({nodes}, node -> {json.scalar('node')}))"
        ),
    )
    activity_struct = json.read(
        "a.node",
        path="a.path",
        list_no="a.list_no",
        activity=lists.NAME,
        entries=json.elements_at("dependsOn").then(
            lambda nodes: f"transform({nodes}, entry -> {dependency_struct})"
        ),
        seconds=json.node_at("policy").then(_worst_case_duration_expr),
    )
    activities = f"transform({lists.flatten_in_document_order('resource')}, a -> {activity_struct})"
    select_exprs = alias_expressions(workflow="resource_name", activities=activities)
    return resources(current_templates, WORKFLOWS).selectExpr(
        "factory_id", *select_exprs
    )


def compute_critical_paths(workflows_df: DataFrame) -> DataFrame:
    """Compute each activity's worst-case ``duration_sec``, earliest ``start_sec`` and ``slack_sec``.

    An activity waits for its dependencies in the same list, regardless of dependency conditions.
    Every attempt is assumed to time out, and a container takes as long as one run of its slowest
    child list. Calls to other workflows are not followed. Activities with zero slack form the
    critical path. If any activity is ``on_cycle``, all timings in its workflow are null.
    """
    task_struct = struct(
        depth="size(a.path)",
        list_no="a.list_no",
        name=reference_key("a.activity"),
        needs=f"transform(a.entries, entry -> {reference_key('entry.depends_on')})",
        seconds="a.seconds",
    )
    return (
        workflows_df.withColumn(
            "times",
            schedule_column(F.expr(f"transform(activities, a -> {task_struct})")),
        )
        .selectExpr(
            *_WORKFLOW_KEY, "posexplode(arrays_zip(activities, times)) AS (position, a)"
        )
        .selectExpr(
            *_WORKFLOW_KEY,
            "position + 1 AS activity_no",
            "a.activities.activity",
            "a.times.*",
        )
    )


def list_dependency_entries(workflows_df: DataFrame) -> DataFrame:
    """List ``dependsOn`` entries with their conditions, flagging targets missing from the same list."""
    activities_df = workflows_df.selectExpr(
        *_WORKFLOW_KEY, "posexplode(activities) AS (position, a)"
    )
    scope_exprs = [
        *_WORKFLOW_KEY,
        "array_append(slice(a.path, 1, size(a.path) - 1), a.list_no) AS list",
    ]
    names_df = activities_df.selectExpr(
        *scope_exprs, *alias_expressions(name=reference_key("a.activity"), found="true")
    )
    return (
        activities_df.selectExpr(
            *scope_exprs, "position", "a.activity", "posexplode(a.entries) AS (at, e)"
        )
        .withColumn("name", F.expr(reference_key("e.depends_on")))
        .join(names_df.distinct(), [*_WORKFLOW_KEY, "list", "name"], "left")
        .selectExpr(
            *_WORKFLOW_KEY,
            "position + 1 AS activity_no",
            "activity",
            "at + 1 AS dependency_no",
            "e.*",
            "found IS NULL AS is_dangling",
        )
    )


def _worst_case_duration_expr(policy: str) -> str:
    """Return the total seconds for all attempts and retry intervals, or null on 64-bit overflow.

    The timeout format is ``[days.]HH:mm:ss``. Missing, invalid or negative values count as 0.
    """
    policy_struct = json.read(
        policy,
        timeout=json.scalar_at("timeout").or_empty(),
        retry=json.int_at("retry").then(lambda value: f"bigint(greatest({value}, 0))"),
        pause=json.int_at("retryIntervalInSeconds").then(
            lambda value: f"greatest({value}, 0)"
        ),
    )
    total_seconds = "policy.retry * policy.pause"
    for group, unit_seconds in enumerate(_SECONDS_PER_PART, 1):
        digits = f"'0' || regexp_extract(policy.timeout, {literal(_TIMEOUT_PATTERN)}, {group})"
        part_seconds = f"try_multiply(try_cast({digits} AS BIGINT), {unit_seconds} * (policy.retry + 1))"
        total_seconds = f"try_add({total_seconds}, {part_seconds})"
    return let("policy", policy_struct, total_seconds)
