"""Build source-to-target data lineage from each factory's current template.

Join keys are factory and name, so the rows per key are bounded by the contents of one document.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import flat_map, lookup
from templatelens.functions.sql import let, literal, alias_expressions, struct, unpack
from templatelens.functions.text import fold, matches, reference_key
from templatelens.operators import graphs
from templatelens.operators.joins import Lookup
from templatelens.session import stage
from templatelens.templates import activity_lists as lists
from templatelens.templates.connections import (
    DATASET_LOCATION_FIELDS,
    DATASET_SERVICE,
    LOCATION,
)
from templatelens.templates.dataflows import STEP_DATASET
from templatelens.templates.documents import (
    DATAFLOWS,
    DATASETS,
    LINKED_SERVICES,
    TRIGGERS,
    WORKFLOWS,
    explode_resources,
    build_with_id_column,
    build_resource_index,
    of_kind,
    resources,
)
from templatelens.templates.shredded import TABLES

# Loads a shredded table of the current templates by name, with ``factory_id`` as its only ID.
TableLoader = Callable[[str], DataFrame]

# Linked services whose case-folded type has this prefix point to the new warehouse.
NEW_WAREHOUSE_TYPE = "snowflake"

# The resource kinds that :func:`copy_lineage` reads.
COPY_KINDS = (WORKFLOWS, DATASETS, LINKED_SERVICES, TRIGGERS)

_TRIGGER_COLUMNS = ("trigger_name", "trigger_type", "runtime_state", "frequency")
_ENDPOINTS = ("input", "output")
_TABLE_LOCATION_FIELDS = ("service", "schema", "table")
_REFERENCE = json.scalar_at("referenceName")
_TARGET = _REFERENCE.then(lambda dataset: lookup("datasets", reference_key(dataset)))
_STEP_COLUMNS = (
    "step_type",
    "step_order",
    "step_name",
    "dataset",
    "linked_service",
    "target_location",
)


def new_warehouse_services(current_templates: DataFrame) -> DataFrame:
    """Return the new warehouse's linked services, with the number of datasets that use each."""
    service = json.read_field("resource", DATASET_SERVICE.then(reference_key))
    dataset_counts = (
        resources(current_templates, DATASETS)
        .selectExpr("factory_id", unpack(f"struct({service} AS name)"))
        .groupBy("factory_id", "name")
        .agg(F.count("*").alias("dataset_count"))
    )
    return _join_details(
        _get_new_services(make_table_loader(current_templates)),
        "linked_service",
        dataset_counts,
        "name",
    ).selectExpr(
        "factory_id",
        "linked_service",
        "service_type",
        "connect_via",
        "type_properties_json",
        "coalesce(dataset_count, 0) AS dataset_count",
    )


def make_table_loader(current_templates: DataFrame) -> TableLoader:
    """Return a loader backed by parsed templates, for reports that also run on stored tables."""
    builders = {table.name: table.build for table in TABLES}
    return lambda name: build_with_id_column(
        "factory_id", builders[name], current_templates
    )


def dataflow_lineage(load_table: TableLoader) -> DataFrame:
    """Join each data flow step to its table, the workflows that run the flow, and their triggers.

    A workflow runs a flow if it has a data flow activity with the same name. A flow uses the new
    warehouse if any of its steps does.
    """
    targets = load_table("datasets").select(
        "factory_id", "dataset", "target_schema", "target_table"
    )
    services = _get_new_services(load_table).select(
        "factory_id", "linked_service", "service_type"
    )
    dataflow_activities = (
        load_table("activity_tree")
        .filter(matches("activity_type", "ExecuteDataFlow"))
        .select("factory_id", "activity", "workflow")
    )
    uses_new_warehouse = (
        "count(service_type) OVER (PARTITION BY factory_id, dataflow) > 0"
    )
    steps = _join_details(load_table("dataflow_steps"), "dataset", targets, "dataset")
    steps = _join_details(steps, "linked_service", services, "linked_service")
    steps = steps.selectExpr(
        "*", *alias_expressions(uses_new_warehouse=_yes_or_no(uses_new_warehouse))
    )
    dataflow_activities = _join_details(
        dataflow_activities, "workflow", _get_triggers(load_table), "workflow"
    )
    return _join_details(steps, "dataflow", dataflow_activities, "activity").select(
        "factory_id",
        "uses_new_warehouse",
        "workflow",
        "dataflow",
        *_STEP_COLUMNS,
        "target_schema",
        "target_table",
        *_TRIGGER_COLUMNS,
        "start_time",
        "time_zone",
    )


def copy_lineage(current_templates: DataFrame) -> DataFrame:
    """Return one row per top-level copy activity, input, output and trigger."""
    datasets = build_resource_index(
        DATASETS,
        **{field: DATASET_LOCATION_FIELDS[field] for field in _TABLE_LOCATION_FIELDS},
        is_new=DATASET_SERVICE.then(leads_to_new_warehouse),
    )
    top_level_copies = lists.filter_by_type(lists.top_level("resource"), "Copy")
    copy_expr = json.read(
        "a.node",
        workflow="resource_name",
        activity="a.activity",
        **_copy_activity_fields(target=_TARGET),
    )
    copies = explode_resources(
        current_templates,
        WORKFLOWS,
        f"transform({top_level_copies}, a -> {copy_expr})",
        datasets=datasets,
        services=build_service_index(),
    )
    return _with_triggers(
        _explode_endpoint_pairs(copies), make_table_loader(current_templates)
    )


def build_stored_copy_lineage(load_table: TableLoader) -> DataFrame:
    """Return the same rows as :func:`copy_lineage`, using only shredded tables."""
    is_copy = matches("activity_type", "Copy")
    top_level_copies = load_table("activity_tree").filter(
        f"tree_level = 1 AND {is_copy}"
    )
    copy_expr = let(
        "node",
        json.to_node("activity_json"),
        json.read("node", **_copy_activity_fields()),
    )
    pairs = _explode_endpoint_pairs(
        load_table("all_activities")
        .filter(f"json_level = 1 AND {is_copy}")
        .join(top_level_copies, ["factory_id", "workflow", "activity"], "left_semi")
        .selectExpr("factory_id", "workflow", "activity", unpack(copy_expr))
    )
    services = _get_new_services(load_table).select(
        "factory_id", "linked_service", "service_type"
    )
    target = struct(
        service="linked_service",
        schema="target_schema",
        table="target_table",
        is_new="service_type IS NOT NULL",
    )
    targets = _join_details(
        load_table("datasets"), "linked_service", services, "linked_service"
    ).selectExpr("factory_id", "dataset", *alias_expressions(target=target))
    for endpoint in _ENDPOINTS:
        pairs = _join_details(pairs, f"{endpoint}.dataset", targets, "dataset")
        endpoint_with_target = F.col(endpoint).withField("target", F.col("target"))
        pairs = pairs.withColumn(endpoint, endpoint_with_target).drop("target")
    return _with_triggers(pairs, load_table)


def copy_file_lineage(current_templates: DataFrame) -> DataFrame:
    """Return input and output locations for copies at any depth that read or write a file."""
    is_file = json.node_at(LOCATION).then(json.is_object)
    copy_expr = json.read(
        "a.node",
        workflow="resource_name",
        activity="coalesce(a.activity, '')",
        nesting_level="a.nesting_level",
        **{
            f"{endpoint}s": _copy_endpoints_field(f"{endpoint}s", target=_TARGET)
            for endpoint in _ENDPOINTS
        },
    )
    copies = explode_resources(
        current_templates,
        WORKFLOWS,
        f"transform({lists.filter_by_type(lists.flatten_activities('resource'), 'Copy')}, a -> {copy_expr})",
        datasets=build_resource_index(
            DATASETS, **DATASET_LOCATION_FIELDS, is_file=is_file
        ),
    )
    direction = """CASE
        WHEN input.target.is_file AND output.target.is_file THEN 'file_to_file'
        WHEN input.target.is_file THEN 'from_file' ELSE 'to_file' END"""
    return (
        _explode_endpoint_pairs(copies)
        .filter("input.target.is_file OR output.target.is_file")
        .selectExpr(
            "factory_id",
            "workflow",
            "activity",
            "nesting_level",
            *alias_expressions(direction=direction),
            *_endpoint_columns(["dataset"], DATASET_LOCATION_FIELDS),
        )
    )


def build_service_index() -> str:
    """Build the linked service index that :func:`leads_to_new_warehouse` reads as ``services``."""
    is_new = json.scalar_at("properties.type").or_empty().then(_is_new_warehouse)
    return build_resource_index(LINKED_SERVICES, is_new=is_new)


def leads_to_new_warehouse(service: str) -> str:
    """Return SQL testing whether ``service`` points to the new warehouse; null if not found."""
    return f"{lookup('services', reference_key(service))}.is_new"


def build_copy_report(lineage: DataFrame) -> DataFrame:
    """Number :func:`copy_lineage` rows per factory, copies to the new warehouse first."""
    line_no = f"""row_number() OVER (PARTITION BY factory_id ORDER BY
        to_new_warehouse DESC, {fold("workflow")}, workflow, {fold("activity")}, activity,
        {", ".join(lineage.columns)})"""
    return lineage.selectExpr(
        "factory_id", *alias_expressions(line_no=line_no), "* EXCEPT (factory_id)"
    )


def build_table_edges(current_templates: DataFrame) -> DataFrame:
    """Build table-to-table edges from all factories' data flows and copies at any depth.

    Tables are identified by case-folded name only. Datasets with no literal table name are skipped.
    """
    copy_expr = json.read(
        "a.node",
        is_copy="true",
        sources=_tables("inputs", _REFERENCE),
        targets=_tables("outputs", _REFERENCE),
    )
    dataflow_expr = json.read(
        "r.resource",
        is_copy="false",
        sources=_tables("properties.typeProperties.sources", STEP_DATASET),
        targets=_tables("properties.typeProperties.sinks", STEP_DATASET),
    )
    copies = lists.filter_by_type(lists.flatten_activities("r.resource"), "Copy")
    transfers = f"""concat(
        {flat_map(of_kind(WORKFLOWS), "r", f"transform({copies}, a -> {copy_expr})")},
        transform({of_kind(DATAFLOWS)}, r -> {dataflow_expr}))"""
    dataset_index = build_resource_index(
        DATASETS, table=json.scalar_at("properties.typeProperties.table").then(fold)
    )
    agg_exprs = alias_expressions(
        copy_count="count_if(is_copy)",
        dataflow_count="count_if(NOT is_copy)",
        factory_count="count(DISTINCT factory_id)",
    )
    return (
        current_templates.selectExpr(
            "factory_id", f"inline({let('datasets', dataset_index, transfers)})"
        )
        .selectExpr("* EXCEPT (sources)", "explode(sources) AS source_table")
        .selectExpr("* EXCEPT (targets)", "explode(targets) AS target_table")
        .filter("source_table <> target_table")
        .groupBy("source_table", "target_table")
        .agg(*map(F.expr, agg_exprs))
    )


def as_graph(edges: DataFrame) -> DataFrame:
    """Convert :func:`build_table_edges` output to the schema that the graph operators expect."""
    return edges.selectExpr("source_table AS source", "target_table AS target")


def migration_groups(edges: DataFrame) -> DataFrame:
    """Find connected components of :func:`build_table_edges`, each named by its min table name."""
    undirected_edges = stage(graphs.to_undirected_edges(as_graph(edges)))
    bidirectional_edges = graphs.to_bidirectional_edges(undirected_edges)
    degrees = bidirectional_edges.groupBy("node").agg(
        F.count("*").alias("neighbour_count")
    )
    members = stage(graphs.connected_components(undirected_edges).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    grouped = Lookup(groups, ["component"]).join(members, spread_by="node")
    return grouped.selectExpr(
        "node AS table_name", "group_name", "group_size", "neighbour_count"
    )


def _join_details(
    df: DataFrame, left_key: str, details: DataFrame, right_key: str
) -> DataFrame:
    """Left-join ``details`` on ``factory_id`` and the case-folded join keys."""
    keyed_details = details.selectExpr(
        f"* EXCEPT ({right_key})", *alias_expressions(_name=reference_key(right_key))
    )
    return (
        df.selectExpr("*", *alias_expressions(_name=fold(left_key)))
        .join(keyed_details, ["factory_id", "_name"], "left")
        .drop("_name")
    )


def _get_triggers(load_table: TableLoader) -> DataFrame:
    details = load_table("trigger_details")
    return details.select(
        "factory_id", "workflow", *_TRIGGER_COLUMNS, "start_time", "time_zone"
    )


def _get_new_services(load_table: TableLoader) -> DataFrame:
    return load_table("linked_services").filter(_is_new_warehouse("service_type"))


def _is_new_warehouse(service_type: str) -> str:
    return f"startswith({fold(service_type)}, {literal(NEW_WAREHOUSE_TYPE)})"


def _yes_or_no(condition: str) -> str:
    return f"IF({condition}, 'Yes', 'No')"


def _copy_activity_fields(**endpoint_fields: json.Field) -> dict[str, json.Field]:
    """Return a copy activity's lineage fields, adding ``endpoint_fields`` to inputs and outputs."""
    parameters = json.fragment_at("parameters")
    return dict(
        inputs=_copy_endpoints_field(
            "inputs", parameters=parameters, **endpoint_fields
        ),
        outputs=_copy_endpoints_field(
            "outputs", parameters=parameters, **endpoint_fields
        ),
        reader_query=json.resolved_at("typeProperties.source.sqlReaderQuery"),
        query=json.resolved_at("typeProperties.source.query"),
        pre_copy_script=json.resolved_at("typeProperties.sink.preCopyScript"),
    )


def _copy_endpoints_field(path: str, **endpoint_fields: json.Field) -> json.Field:
    endpoint_expr = json.read("end", dataset=_REFERENCE, **endpoint_fields)
    return json.elements_at(path).then(
        lambda nodes: f"transform({nodes}, end -> {endpoint_expr})"
    )


def _explode_endpoint_pairs(copies: DataFrame) -> DataFrame:
    for endpoint in _ENDPOINTS:
        copies = copies.selectExpr(
            f"* EXCEPT ({endpoint}s)", f"explode_outer({endpoint}s) AS {endpoint}"
        )
    return copies


def _endpoint_columns(
    endpoint_fields: Iterable[str], target_fields: Iterable[str]
) -> list[str]:
    fields = {name: name for name in endpoint_fields} | {
        name: f"target.{name}" for name in target_fields
    }
    return [
        f"{endpoint}.{field} AS {endpoint}_{name}"
        for endpoint in _ENDPOINTS
        for name, field in fields.items()
    ]


def _with_triggers(pairs: DataFrame, load_table: TableLoader) -> DataFrame:
    return _join_details(
        pairs, "workflow", _get_triggers(load_table), "workflow"
    ).selectExpr(
        "factory_id",
        *alias_expressions(to_new_warehouse=_yes_or_no("output.target.is_new")),
        "workflow",
        "activity",
        *_TRIGGER_COLUMNS,
        *_endpoint_columns(["dataset", "parameters"], _TABLE_LOCATION_FIELDS),
        "coalesce(reader_query, query) AS source_query",
        "pre_copy_script",
    )


def _tables(path: str, dataset: json.Field) -> json.Field:
    target = dataset.then(
        lambda name: f"{lookup('datasets', reference_key(name))}.table"
    )
    table = json.read_field("node", target)
    return json.elements_at(path).then(
        lambda nodes: f"array_compact(array_distinct(transform({nodes}, node -> {table})))"
    )
