"""Flatten workflows into workflow-level tables of counts, parameters and dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.sql import alias_expressions, struct, unpack
from templatelens.functions.text import fold_columns, name_list
from templatelens.templates.activities import WORKFLOW_KEY, with_trees
from templatelens.templates.documents import (
    WORKFLOWS,
    dependencies,
    of_kind,
    read_resources,
)

_PARAMETER_COUNTS = alias_expressions(
    parameter_count="bigint(size(parameters))",
    valued_parameter_count="bigint(size(array_compact(parameters.default_value)))",
)


def with_outlines(templates: DataFrame) -> DataFrame:
    """Add an ``outlines`` array of ``(workflow, parameters, dependencies)`` structs if missing."""
    if "outlines" in templates.columns:
        return templates
    outline = json.read("r.resource", workflow="r.resource_name", **_outline_fields())
    outlines = struct(outlines=f"transform({of_kind(WORKFLOWS)}, r -> {outline})")
    return templates.selectExpr("*", unpack(outlines))


def workflows(templates: DataFrame) -> DataFrame:
    """Return one row per workflow with its activity, parameter and dependency counts."""
    summary = struct(
        workflow="o.workflow",
        activity_count="bigint(size(t.tree))",
        parameters="o.parameters",
        dependencies="o.dependencies",
    )
    summaries = f"zip_with(outlines, trees, (o, t) -> {summary})"
    return (
        with_outlines(with_trees(templates))
        .selectExpr("template_id", f"inline({summaries})")
        .selectExpr(
            *WORKFLOW_KEY,
            "activity_count",
            *_PARAMETER_COUNTS,
            "bigint(size(dependencies)) AS dependency_count",
        )
    )


def workflow_parameters(templates: DataFrame) -> DataFrame:
    """Return workflow parameters with their scalar defaults and per-workflow counts."""
    return (
        _select_outline_field(templates, "parameters")
        .selectExpr("*", *_PARAMETER_COUNTS)
        .selectExpr(
            *WORKFLOW_KEY,
            "inline(parameters)",
            "parameter_count",
            "valued_parameter_count",
        )
    )


def workflow_dependencies(templates: DataFrame) -> DataFrame:
    """Return workflow dependency edges, whether or not their targets exist."""
    return _select_outline_field(templates, "dependencies").selectExpr(
        *WORKFLOW_KEY, "inline(dependencies)"
    )


def dependency_lists(templates: DataFrame) -> DataFrame:
    """Count and list each workflow's dependencies, grouped by normalized kind."""
    return (
        workflow_dependencies(templates)
        .selectExpr(*WORKFLOW_KEY, *fold_columns("dependency_kind"), "dependency_name")
        .groupBy(*WORKFLOW_KEY, "dependency_kind")
        .agg(
            F.count("*").alias("dependency_count"),
            F.expr(name_list("dependency_name")).alias("dependency_list"),
        )
    )


def _select_outline_field(templates: DataFrame, field_name: str) -> DataFrame:
    """Select one field per workflow from ``outlines`` if present, or read just that field."""
    if "outlines" in templates.columns:
        return templates.selectExpr("template_id", "inline(outlines)").select(
            *WORKFLOW_KEY, field_name
        )
    return read_resources(
        templates, WORKFLOWS, "workflow", **{field_name: _outline_fields()[field_name]}
    )


def _outline_fields() -> dict[str, json.Field]:
    return {"parameters": _parameters_field(), "dependencies": dependencies()}


def _parameters_field() -> json.Field:
    parameter = json.read(
        "member.value",
        parameter_name="member.key",
        parameter_type=json.scalar_at("type"),
        default_value=json.scalar_at("defaultValue"),
    )
    return json.members_at("properties.parameters").then(
        lambda members: f"transform({members}, member -> {parameter})"
    )
