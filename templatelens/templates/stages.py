"""Resolve a template's parameters for each deployment stage using that stage's parameter file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.json_documents import parse_document
from templatelens.functions.settings import ROOT_PREFIX
from templatelens.functions.sql import let, literal, alias_expressions, struct, unpack
from templatelens.functions.text import fold_columns
from templatelens.templates.parameters import to_folded_key_map

DEFAULTS_STAGE = "(defaults)"


def effective_parameters(templates: DataFrame, parameter_files: DataFrame) -> DataFrame:
    """Return the effective parameter values of each factory's current template, per stage.

    A stage's latest valid parameter file overrides the template's defaults. ``origin`` records
    the source of the value: ``file``, ``default``, ``unset``, or ``undeclared`` for a
    parameter that appears only in the file.
    """
    declared = templates.select("factory_id", "template_id", "parameters")
    origin = """CASE
        WHEN supplied.declared IS NULL THEN 'undeclared'
        WHEN supplied.given.node IS NOT NULL THEN 'file'
        WHEN supplied.declared.node IS NOT NULL THEN 'default'
        ELSE 'unset' END"""
    return (
        _get_latest_files(parameter_files)
        .join(declared, "factory_id")
        .selectExpr("*", f"explode({_supplied_values()}) AS (parameter_name, supplied)")
        .selectExpr(
            "factory_id",
            "stage_name",
            "parameter_name",
            "template_id",
            "file_id",
            *alias_expressions(
                origin=origin, parameter_value=json.value(_effective_value("supplied"))
            ),
        )
    )


def build_root_scopes(templates: DataFrame, parameter_files: DataFrame) -> DataFrame:
    """Build the ``roots`` scope of template parameter values for each factory and stage.

    Includes every stage with a parameter file, plus :data:`DEFAULTS_STAGE`, which has none.
    """
    default_stages = templates.selectExpr(
        "factory_id", f"{literal(DEFAULTS_STAGE)} AS stage_name"
    )
    files = _get_latest_files(parameter_files).unionByName(
        default_stages, allowMissingColumns=True
    )
    declared = (
        f"filter(map_entries({_supplied_values()}), p -> p.value.declared IS NOT NULL)"
    )
    entry = struct(
        key=f"concat({literal(ROOT_PREFIX)}, p.key)", value=_effective_value("p.value")
    )
    return files.join(
        templates.select("factory_id", "parameters"), "factory_id"
    ).selectExpr(
        "factory_id",
        "stage_name",
        *alias_expressions(roots=f"transform({declared}, p -> {entry})"),
    )


def _supplied_values() -> str:
    """Map normalized parameter names to template (``declared``) and file (``given``) values."""

    def node_map_expr(parameters: str, key: str) -> str:
        entry = json.read("member", node=json.node_at(key))
        return f"transform_values({to_folded_key_map(parameters)}, (name, member) -> {entry})"

    return f"""map_zip_with(
        {node_map_expr("parameters", "defaultValue")},
        {node_map_expr("file_parameters", "value")},
        (name, declared, given) -> struct(declared, given))"""


def _effective_value(supplied: str) -> str:
    return f"coalesce({supplied}.given.node, {supplied}.declared.node)"


def _get_latest_files(parameter_files: DataFrame) -> DataFrame:
    contents = json.read(
        "root", is_valid="root IS NOT NULL", file_parameters=json.node_at("parameters")
    )
    latest_file = F.max_by(F.struct("file_id", "file_parameters"), "file_id").alias(
        "newest"
    )
    return (
        parameter_files.selectExpr(
            "factory_id", "file_id", *fold_columns("stage_name"), "body"
        )
        .selectExpr("*", unpack(let("root", parse_document("body"), contents)))
        .filter("is_valid")
        .groupBy("factory_id", "stage_name")
        .agg(latest_file)
        .select("factory_id", "stage_name", "newest.*")
    )
