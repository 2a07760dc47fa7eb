"""Extract table lineage from the SQL embedded in activities, which datasets do not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.settings import EMPTY_SCOPE, evaluate
from templatelens.functions.sql import let, literal, alias_expressions, struct
from templatelens.functions.sql_text import UNKNOWN_PLACEHOLDER, table_references
from templatelens.operators.joins import Lookup
from templatelens.templates import activity_lists as lists
from templatelens.templates.documents import WORKFLOWS, resources

# The settings under an activity's typeProperties that contain SQL, excluding scripts.
_SQL_SETTINGS = ("source.sqlReaderQuery", "source.query", "sink.preCopyScript")


def extract_table_references(current_templates: DataFrame) -> DataFrame:
    """Return the tables read and written by each activity's queries and scripts, at any depth.

    In dynamic SQL, values that come from outside the expression are replaced with placeholders.
    ``table_name`` is null if the name contains a placeholder.
    """
    settings = json.read(
        "node",
        scripts=json.elements_at("typeProperties.scripts"),
        **{
            setting: json.resolved_at(f"typeProperties.{setting}")
            for setting in _SQL_SETTINGS
        },
    )
    setting_structs = ", ".join(
        struct(setting=literal(s), sql=f"own.`{s}`") for s in _SQL_SETTINGS
    )
    script_struct = struct(
        setting="concat('scripts[', i, ']')",
        sql=json.read_field("script", json.resolved_at("text")),
    )
    sql_entries = f"concat(array({setting_structs}), transform(own.scripts, (script, i) -> {script_struct}))"
    rendered_sql = let(
        "node",
        json.from_text("sql"),
        evaluate("node", EMPTY_SCOPE, literal(UNKNOWN_PLACEHOLDER)),
    )
    tables = let(
        "node", rendered_sql, let("text", json.scalar("node"), table_references("text"))
    )
    context_columns = ["factory_id", "workflow", "activity", "activity_type", "setting"]
    return (
        resources(current_templates, WORKFLOWS)
        .selectExpr(
            "*",
            "resource_name AS workflow",
            f"inline({lists.flatten_activities('resource')})",
        )
        .selectExpr(
            "*",
            f"inline(filter({let('own', settings, sql_entries)}, t -> t.sql IS NOT NULL))",
        )
        .selectExpr(*context_columns, f"inline({tables})")
        .fillna("", ["activity"])
    )


def with_catalog_matches(references: DataFrame, known_tables: DataFrame) -> DataFrame:
    """Add each warehouse's catalog match type to the output of :func:`extract_table_references`.

    ``known_tables`` lists both warehouses' tables by ``side`` and case-folded ``table_schema`` and
    ``table_name``. ``left_match`` and ``right_match`` are ``schema and name``, ``name`` if only the
    name matches, or null.
    """
    sides = ("left", "right")
    matched = references
    for match_type, join_keys in (
        ("exact", ["table_schema", "table_name"]),
        ("named", ["table_name"]),
    ):
        flags = alias_expressions(
            **{f"{side}_{match_type}": f"bool_or(side = '{side}')" for side in sides}
        )
        catalog_entries = known_tables.groupBy(*join_keys).agg(*map(F.expr, flags))
        matched = Lookup(catalog_entries, join_keys).join(
            matched, "left", spread_by="factory_id"
        )
    match_exprs = {
        f"{side}_match": f"CASE WHEN {side}_exact THEN 'schema and name'"
        f" WHEN {side}_named THEN 'name' END"
        for side in sides
    }
    return matched.selectExpr(*references.columns, *alias_expressions(**match_exprs))
