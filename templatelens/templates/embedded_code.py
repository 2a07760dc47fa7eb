"""Shredded tables of the queries, expressions and procedure calls embedded in activities.

Rows are numbered within each workflow, ordered by the activity's position among its siblings, then
by its name, then by its path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import flat_map
from templatelens.functions.object_names import normalize_procedure_name
from templatelens.functions.sql import let, alias_expressions, struct, unpack
from templatelens.functions.text import matches, name_list, name_order
from templatelens.templates import activity_lists as lists
from templatelens.templates.activities import WORKFLOW_KEY, activity_trees

_ACTIVITY_FIELDS = {"activity": "a.activity", "activity_type": "a.activity_type"}


def lookup_queries(templates: DataFrame) -> DataFrame:
    """Return the query expressions of lookup activities, excluding literal queries."""
    query = json.read(
        "a.node",
        **_ACTIVITY_FIELDS,
        query_text=json.scalar_at("typeProperties.source.query.value"),
    )
    queries = f"transform({_sort_activities(lists.filter_by_type('tree', 'Lookup'))}, a -> {query})"
    return _explode_numbered(
        templates, f"filter({queries}, q -> q.query_text IS NOT NULL)", "query_no"
    )


def variable_assignments(templates: DataFrame) -> DataFrame:
    """Return one row per variable assignment; ``value_expression`` is null for literals."""
    assignment = json.read(
        "a.node",
        **_ACTIVITY_FIELDS,
        variable_name=json.scalar_at("typeProperties.variableName"),
        value_expression=json.scalar_at("typeProperties.value.value"),
    )
    setters = _sort_activities(lists.filter_by_type("tree", "SetVariable"))
    return _explode_numbered(
        templates, f"transform({setters}, a -> {assignment})", "assignment_no"
    )


def sql_queries(templates: DataFrame) -> DataFrame:
    """Extract SQL from reader queries and from script blocks defined as expressions."""
    settings = json.read(
        "a.node",
        query_text=json.resolved_at("typeProperties.source.sqlReaderQuery"),
        query_type=json.scalar_at("typeProperties.source.sqlReaderQuery.type"),
        scripts=json.elements_at("typeProperties.scripts"),
    )
    reader_query = struct(
        **_ACTIVITY_FIELDS, query_text="own.query_text", query_type="own.query_type"
    )
    script_query = json.read(
        "text",
        **_ACTIVITY_FIELDS,
        query_text=json.scalar_at("value"),
        query_type=json.scalar_at("type"),
    )
    script_texts = f"transform(own.scripts, script -> {json.read_field('script', json.node_at('text'))})"
    activity_queries = f"""concat(
        filter(array({reader_query}), q -> q.query_text IS NOT NULL),
        transform(filter({script_texts}, text -> {json.is_object("text")}), text -> {script_query}))"""
    candidates = _sort_activities(
        lists.prefilter_by_keys("tree", "sqlReaderQuery", "scripts")
    )
    workflow_queries = flat_map(candidates, "a", let("own", settings, activity_queries))
    return _explode_numbered(templates, workflow_queries, "query_no")


def procedure_parameters(templates: DataFrame) -> DataFrame:
    """Return one row per stored procedure call and parameter, with names as ``[schema].[name]``.

    Calls from lookup activities are numbered separately. A call without parameters has one
    row with ``parameter_no`` 0.
    """
    calls = f"""concat(
        {_extract_calls(False, "typeProperties", "storedProcedureName")},
        {_extract_calls(True, "typeProperties.source", "sqlReaderStoredProcedureName")})"""
    parameter = json.read(
        "parameter.value",
        parameter_name="parameter.key",
        data_type=json.scalar_at("type"),
        value_type=json.scalar_at("value.type"),
        parameter_value=json.resolved_at("value"),
    )
    return (
        activity_trees(templates)
        .selectExpr(*WORKFLOW_KEY, f"inline({calls})")
        .selectExpr("*", "posexplode_outer(parameters) AS (position, parameter)")
        .selectExpr(
            *WORKFLOW_KEY,
            "activity",
            "is_lookup",
            "call_no",
            "coalesce(position + 1, 0) AS parameter_no",
            "activity_type",
            "procedure_name",
            unpack(parameter),
        )
    )


def procedure_calls(templates: DataFrame) -> DataFrame:
    """Aggregate :func:`procedure_parameters` by workflow, lowercased procedure and call number."""
    aggregations = alias_expressions(
        activity_types=name_list("activity_type", distinct=True),
        type_count="bigint(size(collect_set(activity_type)))",
        parameter_count="count_if(parameter_no > 0)",
        valued_parameter_count="count(parameter_value)",
    )
    return (
        procedure_parameters(templates)
        .withColumn("procedure_name", F.lower("procedure_name"))
        .groupBy(*WORKFLOW_KEY, "procedure_name", "call_no")
        .agg(*map(F.expr, aggregations))
    )


def _sort_activities(activities: str) -> str:
    sort_struct = struct(
        activity_no="a.activity_no",
        name=name_order("a.activity"),
        activity_path="a.activity_path",
        **_ACTIVITY_FIELDS,
        node="a.node",
    )
    return f"sort_array(transform({activities}, a -> {sort_struct}))"


def _explode_numbered(
    templates: DataFrame, array_expr: str, number_column: str
) -> DataFrame:
    return (
        activity_trees(templates)
        .selectExpr(*WORKFLOW_KEY, f"posexplode({array_expr}) AS (position, found)")
        .selectExpr(
            *WORKFLOW_KEY,
            "found.activity",
            f"position + 1 AS {number_column}",
            "found.* EXCEPT (activity)",
        )
    )


def _extract_calls(is_lookup: bool, settings_path: str, name_key: str) -> str:
    candidates = lists.prefilter_by_keys("tree", name_key)
    callers = f"filter({candidates}, a -> ({matches('a.activity_type', 'Lookup')}) = {is_lookup})"
    settings = json.read(
        "a.node",
        **_ACTIVITY_FIELDS,
        name=json.resolved_at(f"{settings_path}.{name_key}"),
        parameters=json.members_at(f"{settings_path}.storedProcedureParameters"),
    )
    calls = f"filter(transform({_sort_activities(callers)}, a -> {settings}), a -> a.name IS NOT NULL)"
    call = struct(
        **_ACTIVITY_FIELDS,
        is_lookup=str(is_lookup),
        call_no="i + 1",
        procedure_name=normalize_procedure_name("a.name"),
        parameters="a.parameters",
    )
    return f"transform({calls}, (a, i) -> {call})"
