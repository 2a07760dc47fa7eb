"""Shredded tables for data flows."""

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import lookup
from templatelens.functions.sql import let, literal
from templatelens.functions.text import reference_key
from templatelens.templates.connections import DATASET_SERVICE
from templatelens.templates.documents import (
    DATAFLOWS,
    DATASETS,
    dependencies,
    explode_resources,
    build_resource_index,
    read_resources,
)

# Placeholder target for a step whose dataset is missing or has no literal table or file name.
UNKNOWN_TARGET = "Dynamic/Parameter"

STEP_DATASET = json.scalar_at("dataset.referenceName")


def dataflows(templates: DataFrame) -> DataFrame:
    """Return data flows with their dependency counts."""
    return _with_dependencies(templates).selectExpr(
        "template_id",
        "dataflow",
        "dataflow_type",
        "bigint(size(dependencies)) AS dependency_count",
    )


def dataflow_dependencies(templates: DataFrame) -> DataFrame:
    """Return data flow dependency edges; a flow with none gets one row with empty strings."""
    return (
        _with_dependencies(templates)
        .selectExpr(
            "template_id", "dataflow", "inline_outer(dependencies)", "dataflow_type"
        )
        .fillna("", ["dependency_kind", "dependency_name"])
    )


def dataflow_steps(templates: DataFrame) -> DataFrame:
    """Return data flow sources, sinks and dataset-reading transformations, with their targets."""
    dataset_index = build_resource_index(
        DATASETS,
        dataset_type=json.scalar_at("properties.type"),
        linked_service=DATASET_SERVICE,
        folder=json.scalar_at("properties.folder.name"),
        target_location=_target_location_field(),
    )
    flow_expr = json.read(
        "resource",
        sources=_steps_field("sources", "Source"),
        sinks=_steps_field("sinks", "Sink"),
        others=_steps_field("transformations", "Transformation"),
    )
    steps_expr = "concat(flow.sources, flow.sinks, filter(flow.others, s -> s.dataset IS NOT NULL))"
    columns = (
        "dataflow",
        "step_type",
        "step_order",
        "step_name",
        "dataset",
        "target.*",
    )
    return (
        explode_resources(
            templates,
            DATAFLOWS,
            let("flow", flow_expr, steps_expr),
            datasets=dataset_index,
        )
        .select("template_id", *columns)
        .fillna(
            "", ["step_name", "dataset", "dataset_type", "linked_service", "folder"]
        )
        .fillna(UNKNOWN_TARGET, ["target_location"])
    )


def _with_dependencies(templates: DataFrame) -> DataFrame:
    return read_resources(
        templates,
        DATAFLOWS,
        "dataflow",
        dataflow_type=json.scalar_at("properties.type"),
        dependencies=dependencies(),
    )


def _steps_field(key: str, step_type: str) -> json.Field:
    step_expr = json.read(
        "node",
        dataflow="resource_name",
        step_type=literal(step_type),
        step_order="i",
        step_name=json.scalar_at("name"),
        dataset=STEP_DATASET,
        target=STEP_DATASET.then(lambda name: lookup("datasets", reference_key(name))),
    )
    return json.elements_at(f"properties.typeProperties.{key}").then(
        lambda nodes: f"transform({nodes}, (node, i) -> {step_expr})"
    )


def _target_location_field() -> json.Field:
    """Build the most fully qualified table name or file path from a dataset's literal values."""
    keys = (
        "schema",
        "table",
        "location.fileSystem",
        "location.folderPath",
        "location.fileName",
    )

    def format_location(*nodes: str) -> str:
        schema, table, file_system, folder, file = map(json.scalar, nodes)
        return f"""coalesce(
            concat({schema}, '.', {table}),
            concat({file_system}, '/', {folder}, '/', {file}),
            concat({folder}, '/', {file}),
            {table})"""

    return json.Field(
        tuple(f"properties.typeProperties.{key}" for key in keys), format_location
    )
