"""Column-level lineage across chains of copy activities in all factories.

A column is identified by ``warehouse`` (``left`` or ``right``), ``table`` and ``column``, all
case-folded; catalog and schema names are ignored. Most factories may copy the same table, so to
avoid skew, copies are deduplicated before any join and table names are never a plain join key.
"""

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import lookup
from templatelens.functions.sql import literal, alias_expressions, struct
from templatelens.functions.text import fold, reference_key
from templatelens.operators.graphs import shortest_paths
from templatelens.operators.joins import Lookup
from templatelens.session import run_concurrently, stage
from templatelens.templates import activity_lists as lists
from templatelens.templates.connections import DATASET_SERVICE
from templatelens.templates.documents import (
    DATASETS,
    WORKFLOWS,
    explode_resources,
    build_resource_index,
)
from templatelens.templates.lineage import leads_to_new_warehouse, build_service_index

_COLUMN_ID_FIELDS = ("warehouse", "table", "column")
_MAPPINGS_PATH = "typeProperties.translator.mappings"


def extract_column_links(
    latest_templates: DataFrame, left_columns: DataFrame, right_columns: DataFrame
) -> DataFrame:
    """Extract distinct ``source`` to ``target`` column links from copies, excluding self-links.

    A copy activity at any nesting depth links each input to each output, provided both have a
    literal table name and a linked service. Explicit mappings link the columns they name, even if
    those are not in the catalog. Without mappings, both tables' catalog columns are matched by name.
    """
    catalog = (
        _select_catalog_columns(left_columns, "left")
        .union(_select_catalog_columns(right_columns, "right"))
        .distinct()
    )
    mappings, catalog = run_concurrently(
        latest_templates.sparkSession,
        lambda: stage(_extract_column_mappings(latest_templates)),
        lambda: stage(catalog),
    )
    source_lookup = Lookup(
        catalog.toDF("input", "from_column"), ["input"], is_stored=True
    )
    target_lookup = Lookup(
        catalog.toDF("output", "to_column"), ["output", "to_column"], is_stored=True
    )
    unmapped = mappings.filter("from_column IS NULL").select("input", "output")
    candidates = source_lookup.join(unmapped, spread_by="output").selectExpr(
        "*", "from_column AS to_column"
    )
    implicit_mappings = target_lookup.join(candidates, "left_semi", spread_by="input")
    link_exprs = alias_expressions(
        source=_column_struct("input", "from_column"),
        target=_column_struct("output", "to_column"),
    )
    explicit_mappings = mappings.filter("from_column IS NOT NULL")
    return (
        explicit_mappings.unionByName(implicit_mappings)
        .selectExpr(*link_exprs)
        .filter("source <> target")
        .distinct()
    )


def trace_lineage(links: DataFrame) -> DataFrame:
    """Return all upstream sources of each target column, with the minimum number of ``hops``.

    A column in a cycle is its own source. ``is_origin`` flags sources with no incoming links.
    """
    paths = shortest_paths(links)
    targets = (
        paths.filter("hops = 1")
        .selectExpr("target AS source", "true AS is_fed")
        .distinct()
    )
    columns = (
        f"{endpoint}.{field} AS {endpoint}_{field}"
        for endpoint in ("target", "source")
        for field in _COLUMN_ID_FIELDS
    )
    flagged_paths = Lookup(targets, ["source"]).join(paths, "left", spread_by="target")
    return flagged_paths.selectExpr(*columns, "hops", "is_fed IS NULL AS is_origin")


def _column_struct(table: str, column_name: str) -> str:
    return struct(
        warehouse=f"{table}.warehouse", table=f"{table}.table", column=column_name
    )


def _select_catalog_columns(catalog: DataFrame, side: str) -> DataFrame:
    table = struct(warehouse=literal(side), table=fold("table_name"))
    return catalog.selectExpr(
        *alias_expressions(table=table, column=fold("column_name"))
    )


def _extract_column_mappings(latest_templates: DataFrame) -> DataFrame:
    """Return the mapped columns per ``input`` and ``output`` table, or nulls if a copy has none."""
    dataset_index = build_resource_index(
        DATASETS,
        warehouse=DATASET_SERVICE.then(leads_to_new_warehouse).then(
            lambda is_new: f"map(true, 'right', false, 'left')[{is_new}]"
        ),
        table=json.scalar_at("properties.typeProperties.table").then(fold),
    )
    dataset_field = json.scalar_at("referenceName").then(
        lambda name: lookup("datasets", reference_key(name))
    )
    mapping_expr = json.read(
        "node",
        from_column=json.scalar_at("source.name").then(fold),
        to_column=json.scalar_at("sink.name").then(fold),
    )

    def read_complete_entries(
        path: str, entry_expr: str, *required_fields: str
    ) -> json.Field:
        is_complete = " AND ".join(
            f"entry.{field} IS NOT NULL" for field in required_fields
        )
        return json.elements_at(path).then(
            lambda nodes: f"filter(transform({nodes}, node -> {entry_expr}), entry -> {is_complete})"
        )

    copy_expr = json.read(
        "a.node",
        inputs=read_complete_entries(
            "inputs", json.read_field("node", dataset_field), "warehouse", "table"
        ),
        outputs=read_complete_entries(
            "outputs", json.read_field("node", dataset_field), "warehouse", "table"
        ),
        mappings=read_complete_entries(
            _MAPPINGS_PATH, mapping_expr, "from_column", "to_column"
        ),
    )
    copies_expr = f"transform({lists.filter_by_type(lists.flatten_activities('resource'), 'Copy')}, a -> {copy_expr})"
    return (
        explode_resources(
            latest_templates,
            WORKFLOWS,
            copies_expr,
            datasets=dataset_index,
            services=build_service_index(),
        )
        .selectExpr("explode(array_distinct(inputs)) AS input", "outputs", "mappings")
        .selectExpr("input", "explode(array_distinct(outputs)) AS output", "mappings")
        .selectExpr("input", "output", "inline_outer(mappings)")
        .distinct()
    )
