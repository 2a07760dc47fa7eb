"""Validate submitted templates and split them into resources.

The rest of this package builds on the *parsed templates* produced here: one row per template,
with its root ``parameters`` as a JSON node and its ``resources`` as an array of
``(resource_pos, resource_kind, resource_name, resource)``. The kind is case-folded, the name keeps
its original spelling, and ``resource`` is the JSON node. Each known kind also has its own array
column, so a table built from a staged copy reads only the kinds it needs; see :func:`of_kind`. All
these arrays are derived lazily from ``resource_texts``, which holds compact JSON.

Shredding passes ``template_id`` through unchanged, so it can be replaced with any value that
identifies the row; see :func:`build_with_id_column`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import distinct_by, flat_map, index
from templatelens.functions.json_documents import (
    is_well_formed,
    split_document,
    trim_document,
)
from templatelens.functions.sql import (
    let,
    literal,
    literals,
    alias_expressions,
    struct,
    unpack,
)
from templatelens.functions.text import fold
from templatelens.operators.fetching import ORIGIN_COLUMN, fetch_rows_by_key, origin
from templatelens.session import stage

# Case-folded resource kinds.
WORKFLOWS = "pipelines"
DATASETS = "datasets"
DATAFLOWS = "dataflows"
LINKED_SERVICES = "linkedservices"
RUNTIMES = "integrationruntimes"
TRIGGERS = "triggers"
GLOBAL_PARAMETERS = "globalparameters"
KINDS = (
    WORKFLOWS,
    DATASETS,
    DATAFLOWS,
    LINKED_SERVICES,
    RUNTIMES,
    TRIGGERS,
    GLOBAL_PARAMETERS,
)

# Up to this many submissions per core, parsing them all is faster than selecting the latest first.
SHORT_HISTORY_PER_CORE = 1000

# Prefixes and suffix that the export format adds to resource types, names and dependencies.
_TYPE_PREFIX = "Microsoft.DataFactory/factories/"
_NAME_PREFIX = "[concat(parameters('factoryName'), '/"
_DEPENDENCY_PREFIX = "[concat(variables('factoryId'), '/"
_WRAPPER_SUFFIX = "')]"

_INVALID_JSON_ERROR = "the body is not exactly one strict JSON object or array"
_PARSER_LIMIT_ERROR = (
    "the body is JSON, but nests about 1,000 deep or has a key over 50,000 characters"
)
_DUPLICATE_RESOURCE_ERROR = "two resources have the same kind and name"


def parse_templates(submissions: DataFrame) -> DataFrame:
    """Parse the ``body`` of every submission, keeping its other columns.

    Besides ``parameters`` and ``resources`` this adds ``document``, the trimmed body;
    ``is_valid``, whether it is strict JSON; ``is_sound``, whether it is valid and has no
    duplicate resources by kind and name; and ``problem``, the error message if it is not sound.
    """
    contents_expr = struct(
        is_valid="parts IS NOT NULL",
        parameters=f"IF({json.is_object('parts.parameters')}, parts.parameters, NULL)",
        resource_texts=_identify_resources("coalesce(parts.resources, array())"),
    )
    parsed_body = let(
        "parts", split_document("body", "parameters", "resources"), contents_expr
    )
    resource_keys = f"transform(resource_texts, r -> {resource_key('r.resource_kind', 'r.resource_name')})"
    is_sound = (
        f"is_valid AND size(array_distinct({resource_keys})) = size(resource_texts)"
    )
    error_expr = f"""CASE
        WHEN is_sound THEN NULL
        WHEN is_valid THEN {literal(_DUPLICATE_RESOURCE_ERROR)}
        WHEN {is_well_formed("body")} THEN {literal(_PARSER_LIMIT_ERROR)}
        ELSE {literal(_INVALID_JSON_ERROR)} END"""
    derived_columns = alias_expressions(
        parameters=json.to_node("parameters"),
        document=trim_document("body"),
        problem=error_expr,
    )
    return with_resource_arrays(
        submissions.selectExpr("*", unpack(parsed_body))
        .selectExpr("*", *alias_expressions(is_sound=is_sound))
        .selectExpr("* EXCEPT (body, parameters)", *derived_columns)
    )


def sound_templates(submissions: DataFrame) -> DataFrame:
    """Return the parsed templates that can be shredded, without raw text or validation columns."""
    templates = parse_templates(submissions).filter("is_sound")
    return templates.drop("description", "document", "is_valid", "is_sound", "problem")


def current_templates(submissions: DataFrame, *kinds: str) -> DataFrame:
    """Return each factory's latest sound template, parsed and staged.

    If ``kinds`` are given, keep only resources of those kinds and drop the parameters.
    """

    def parse_and_prune(df: DataFrame) -> DataFrame:
        pruned_templates = sound_templates(df).drop("resources", *map(of_kind, KINDS))
        if not kinds:
            return pruned_templates
        filtered_texts = F.expr(_filter_by_kind("resource_texts", *kinds))
        return pruned_templates.withColumn("resource_texts", filtered_texts).drop(
            "parameters"
        )

    return with_resource_arrays(get_latest_usable(submissions, parse_and_prune))


def get_latest_usable(
    submissions: DataFrame, prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage and return each factory's latest row that passes the expensive ``prepare`` step.

    The latest submission almost always passes, so it is selected by id and prepared first. A
    factory's older submissions are all prepared only if it fails. Bodies are fetched in place. A
    short history is prepared in full instead, which takes one Spark job rather than six.
    """
    num_cores = submissions.sparkSession.sparkContext.defaultParallelism
    if submissions.count() <= SHORT_HISTORY_PER_CORE * num_cores:
        return stage(get_latest_per_factory(prepare(submissions)))

    def fetch_and_prepare(selected_ids: DataFrame) -> DataFrame:
        return fetch_rows_by_key(
            submissions,
            selected_ids.select("template_id", ORIGIN_COLUMN),
            "template_id",
            prepare,
        )

    ids = submissions.select("factory_id", "template_id", origin(submissions))
    latest_ids = get_latest_per_factory(ids)
    latest_usable = stage(fetch_and_prepare(latest_ids))
    failed_ids = latest_ids.join(latest_usable, "factory_id", "left_anti")
    candidate_ids = ids.join(
        failed_ids.selectExpr("factory_id", "template_id AS failed_id"), "factory_id"
    )
    fallbacks = fetch_and_prepare(candidate_ids.filter("template_id < failed_id"))
    return stage(get_latest_per_factory(fallbacks)).unionByName(latest_usable)


def get_latest_per_factory(df: DataFrame) -> DataFrame:
    """Return the row with the highest ``template_id`` for each factory.

    Partial aggregation reduces each partition to one row per factory before the shuffle, so a
    factory with many exports does not cause skew.
    """
    value_columns = [column for column in df.columns if column != "factory_id"]
    latest_row = F.max_by(F.struct(*value_columns), "template_id").alias("newest")
    # Joins would infer this filter on only some branches of the plan, preventing shuffle reuse.
    non_null_df = df.filter("factory_id IS NOT NULL")
    return (
        non_null_df.groupBy("factory_id")
        .agg(latest_row)
        .select("factory_id", "newest.*")
    )


def stage_by_kind(templates: DataFrame) -> DataFrame:
    """Stage parsed templates shared by several tables, so they are parsed only once.

    Each resource is stored once, in the column for its kind. Kinds outside :data:`KINDS` are
    dropped because no table reads them.
    """
    resources_expr = f"concat({', '.join(map(of_kind, KINDS))}) AS resources"
    return stage(templates.drop("resources", "resource_texts")).selectExpr(
        "*", resources_expr
    )


def build_with_id_column(
    column: str, build_table: Callable[[DataFrame], DataFrame], templates: DataFrame
) -> DataFrame:
    """Build a shredded table that identifies templates by ``column`` instead of ``template_id``."""
    shredded = build_table(templates.withColumn("template_id", F.col(column)))
    return shredded.withColumnRenamed("template_id", column)


def with_resource_arrays(templates: DataFrame) -> DataFrame:
    """Derive all resource array columns from ``resource_texts``; Spark prunes the unused ones."""
    arrays_by_kind = {
        of_kind(kind): parse_resource_texts(_filter_by_kind("resource_texts", kind))
        for kind in KINDS
    }
    return templates.selectExpr(
        "*",
        *alias_expressions(
            resources=parse_resource_texts("resource_texts"), **arrays_by_kind
        ),
    )


def parse_resource_texts(texts: str) -> str:
    """Build an expression that parses ``resource_texts`` elements into ``resources`` elements."""
    return f"transform({texts}, r -> {replace_resource_node('r', json.to_node('r.resource'))})"


def with_kind_arrays(templates: DataFrame) -> DataFrame:
    """Derive an array column for each of the :data:`KINDS` from ``resources``."""
    return templates.selectExpr(
        "*",
        *alias_expressions(
            **{of_kind(k): _filter_by_kind("resources", k) for k in KINDS}
        ),
    )


def replace_resource_node(entry: str, node: str) -> str:
    """Build a copy of a ``resources`` element with its ``resource`` field set to ``node``."""
    id_fields = (
        f"{entry}.{field}"
        for field in ("resource_pos", "resource_kind", "resource_name")
    )
    return f"struct({', '.join(id_fields)}, {node} AS resource)"


def of_kind(kind: str) -> str:
    """Return the name of the resource array column for one of the :data:`KINDS`."""
    return f"resources_{kind}"


def resources(templates: DataFrame, kind: str | None = None) -> DataFrame:
    """Return one row per resource with its template's columns, optionally filtered by ``kind``."""
    array_column = of_kind(kind) if kind else "resources"
    # With a bare column, Spark would infer a non-empty filter and evaluate the array three times.
    return templates.selectExpr("*", f"inline(concat({array_column}, array()))")


def explode_resources(
    templates: DataFrame, kind: str, rows_expr: str, **indexes: str
) -> DataFrame:
    """Explode ``rows_expr`` for each ``resource`` of a kind, keeping the template's columns.

    ``rows_expr`` may reference ``resource_name`` and the ``indexes``, and an index may reference
    later ones. Indexes are built once within the template's row, so cost is linear in its size.
    """
    per_resource_expr = let(
        "resource",
        "_entry.resource",
        let("resource_name", "_entry.resource_name", rows_expr),
    )
    flattened_expr = flat_map(of_kind(kind), "_entry", per_resource_expr)
    for name, index_expr in indexes.items():
        flattened_expr = let(name, index_expr, flattened_expr)
    return templates.selectExpr("*", f"inline({flattened_expr})")


def read_resources(
    templates: DataFrame, kind: str, name: str, /, **fields: json.Field | str
) -> DataFrame:
    """Return a row per resource of a kind: ``template_id``, its name as ``name``, and ``fields``."""
    return resources(templates, kind).selectExpr(
        "template_id",
        f"resource_name AS {name}",
        unpack(json.read("resource", **fields)),
    )


def build_resource_index(kind: str, /, **fields: json.Field | str) -> str:
    """Build an ``index`` from case-folded name to ``fields`` for a sound template's resources.

    References always resolve within the same template, so an index lookup replaces a join.
    """
    entry = struct(key=fold("r.resource_name"), value=json.read("r.resource", **fields))
    return index(f"transform({of_kind(kind)}, r -> {entry})")


def resource_key(kind: str, name: str) -> str:
    """Build a collision-free string key from a resource's case-folded kind and name."""
    return f"concat(length({fold(kind)}), ':', {fold(kind)}, {fold(name)})"


def dependencies() -> json.Field:
    """Return a field with a resource's distinct ``(dependency_kind, dependency_name)`` pairs.

    Deduplication keeps the spelling of the first occurrence.
    """
    return json.elements_at("dependsOn").then(_split_dependencies)


def _filter_by_kind(resource_array: str, *kinds: str) -> str:
    return f"filter({resource_array}, r -> r.resource_kind IN ({literals(kinds)}))"


def _identify_resources(texts: str) -> str:
    """Extract kinds and names from raw JSON text, where strings can be mistaken for arrays."""

    def extract_name(raw_name: str) -> str:
        parsed_name = let(
            "node",
            json.to_node("text"),
            json.read_field("node", json.scalar_at("name")),
        )
        has_name_prefix = f"startswith({raw_name}, {literal(_NAME_PREFIX)})"
        return _unwrap(
            f"IF({has_name_prefix}, {raw_name}, {parsed_name})", _NAME_PREFIX
        )

    entry_expr = json.read(
        "text",
        resource_pos="pos",
        resource_kind=json.node_at("type").then(_extract_kind),
        resource_name=json.node_at("name").then(extract_name).or_empty(),
        resource="text",
    )
    entries_expr = f"transform({texts}, (text, pos) -> {entry_expr})"
    return f"filter({entries_expr}, r -> r.resource_kind IS NOT NULL)"


def _extract_kind(resource_type: str) -> str:
    is_resource = f"startswith({fold(resource_type)}, {literal(_TYPE_PREFIX.lower())})"
    return f"IF({is_resource}, substr({fold(resource_type)}, {len(_TYPE_PREFIX) + 1}), NULL)"


def _unwrap(text: str, prefix: str) -> str:
    return f"replace(replace({text}, {literal(prefix)}), {literal(_WRAPPER_SUFFIX)})"


def _split_dependencies(nodes: str) -> str:
    string_nodes = f"filter({nodes}, entry -> {json.is_string('entry')})"
    paths = f"transform({string_nodes}, entry -> {_unwrap(json.scalar('entry'), _DEPENDENCY_PREFIX)})"
    dependency_expr = struct(
        dependency_kind="split_part(path, '/', 1)",
        dependency_name="split_part(path, '/', 2)",
    )
    return distinct_by(
        f"transform({paths}, path -> {dependency_expr})",
        lambda entry: resource_key(
            f"{entry}.dependency_kind", f"{entry}.dependency_name"
        ),
    )
