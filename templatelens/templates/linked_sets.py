"""Import exports that are split across several linked files.

A large factory is exported in *parts*, numbered from 0. Each part is a separate template with a
subset of the resources and the root parameters they use, and it may reference any other part in
its *set*. A set is assembled into one template and then shredded like any other.

Each part is parsed once, where it is read. Sets are validated using names only, and only valid
sets are assembled and shredded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.sql import let, literal, alias_expressions, struct
from templatelens.functions.text import fold, reference_key
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store
from templatelens.templates.archive import SnapshotArchive
from templatelens.templates.documents import (
    WORKFLOWS,
    dependencies,
    parse_templates,
    resource_key,
    resources,
    with_resource_arrays,
)
from templatelens.templates.parameters import to_folded_key_map
from templatelens.templates.shredded import stage_for_shredding

PART_KEY = ["template_id", "part_no"]
_EMPTY_MEMBERS = "CAST(array() AS array<struct<key: string, value: string>>)"


def import_sets(parts: DataFrame, store: Store) -> DataFrame:
    """Replace the snapshots in ``store`` with the valid sets and return a summary of each part.

    ``parts`` are submissions with a ``part_no``. A failed set produces no shredded rows. Also
    writes the ``failed_sets`` report with failure reasons, and the results of
    :func:`resource_clashes` and :func:`parameter_conflicts`. A rerun overwrites all
    outputs.
    """
    sets = ValidatedSets(parse_parts(parts))
    archive = SnapshotArchive(store)
    run_concurrently(
        store.spark,
        lambda: archive.replace(sets.sound_templates()),
        lambda: store.report("failed_sets", sets.failed()),
        lambda: store.report("resource_clashes", resource_clashes(sets.holders)),
        lambda: store.report("parameter_conflicts", parameter_conflicts(sets.parsed)),
    )
    return store.publish(
        "parts", sets.describe_parts(archive.history("activity_references"))
    )


def parse_parts(parts: DataFrame) -> DataFrame:
    """Parse each part into its root parameters and resources, dropping the raw body."""
    parsed_columns = ("is_valid", "problem", "parameters", "resource_texts")
    return parse_templates(parts).select(
        "factory_id", *PART_KEY, "exported_at", *parsed_columns
    )


class ValidatedSets:
    """Parsed parts, staged along with each set's validation result in ``verdicts``.

    A set fails if a part is invalid, missing or duplicated, or if two of its resources have the
    same kind and name.
    """

    def __init__(self, parsed_parts: DataFrame):
        self.parsed = stage(parsed_parts)
        self._listed = stage(_list_resources(self.parsed))
        self.holders = stage(_group_parts_by_resource(self._listed))
        self.verdicts = stage(_validate_sets(self.parsed, self.holders))

    def failed(self) -> DataFrame:
        """Return the ``template_id``, ``factory_id`` and ``problem`` of each failed set."""
        return self.verdicts.filter("problem IS NOT NULL")

    def sound_templates(self) -> DataFrame:
        """Assemble the valid sets and stage them for shredding."""
        valid_parts = self.parsed.join(
            self.verdicts.filter("problem IS NULL"), "template_id", "left_semi"
        )
        return stage_for_shredding(assemble_templates(valid_parts))

    def describe_parts(self, references: DataFrame) -> DataFrame:
        """Summarize each part in one row, given the valid sets' shredded ``activity_references``.

        A dependency is ``local`` if its target is in the same part, ``linked`` if it is only in
        other parts, and ``dangling`` otherwise. ``clash_count`` counts the part's resources that
        also appear in another part. ``resolved_references`` counts its workflows' inputs and
        outputs that resolve to a dataset anywhere in the set, and is null for a failed set.
        """
        counts = _count_per_part(self.parsed, self._listed, self.holders, references)
        return counts.join(self.verdicts, "template_id").selectExpr(
            *PART_KEY,
            "factory_id",
            "IF(problem IS NULL, 'imported', 'failed') AS status",
            *counts.columns[len(PART_KEY) : -1],
            "IF(problem IS NULL, resolved_references, NULL) AS resolved_references",
        )


def assemble_templates(parsed_parts: DataFrame) -> DataFrame:
    """Merge each set of parsed parts into one parsed template, with resources in part order.

    If several parts declare the same root parameter, the first part's declaration is kept.
    """
    seen_keys = f"transform(kept, m -> {fold('m.key')})"
    is_new = f"NOT array_contains(known, {fold('m.key')})"
    new_members = f"filter({json.members('part.parameters')}, m -> {is_new})"
    members = f"aggregate(parts, {_EMPTY_MEMBERS}, (kept, part) -> kept || {let('known', seen_keys, new_members)})"
    renumbered_resource = struct(
        resource_pos="position",
        resource_kind="r.resource_kind",
        resource_name="r.resource_name",
        resource="r.resource",
    )
    merged_columns = alias_expressions(
        parameters=json.from_members(members),
        resource_texts=f"transform(flatten(parts.resource_texts), (r, position) -> {renumbered_resource})",
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part_no", "parameters", "resource_texts"))
    )
    # The text compresses so well that AQE would coalesce it into too few partitions for shredding.
    num_partitions = int(
        parsed_parts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return with_resource_arrays(
        parsed_parts.repartition(num_partitions, "template_id")
        .groupBy("template_id", "factory_id")
        .agg(sorted_parts.alias("parts"))
        .selectExpr("template_id", "factory_id", *merged_columns)
    )


def resource_clashes(parts_by_resource: DataFrame) -> DataFrame:
    """Return resources duplicated within a set, with the ``part_nos`` that contain them."""
    return parts_by_resource.filter("occurrences > 1").drop("key")


def parameter_conflicts(parsed_parts: DataFrame) -> DataFrame:
    """Return root parameters with conflicting declarations in a set, and their ``part_nos``."""
    declarations = (
        f"explode({to_folded_key_map('parameters')}) AS (parameter_name, declaration)"
    )
    agg_exprs = alias_expressions(
        part_nos="sort_array(collect_set(part_no))",
        versions="size(collect_set(sha2(coalesce(declaration, ''), 256)))",
    )
    return (
        parsed_parts.selectExpr(*PART_KEY, declarations)
        .groupBy("template_id", "parameter_name")
        .agg(*map(F.expr, agg_exprs))
        .filter("versions > 1")
    )


def _list_resources(parsed_parts: DataFrame) -> DataFrame:
    """List each resource's ``key`` and dependency keys (``needs``); an empty name yields null."""
    dependency_key = resource_key(
        "d.dependency_kind", reference_key("d.dependency_name")
    )
    keys = alias_expressions(
        key=resource_key("resource_kind", "resource_name"),
        needs=f"transform({json.read_field('resource', dependencies())}, d -> {dependency_key})",
    )
    return resources(with_resource_arrays(parsed_parts)).selectExpr(
        *PART_KEY, "resource_kind", "resource_name", *keys
    )


def _group_parts_by_resource(resources_df: DataFrame) -> DataFrame:
    agg_exprs = alias_expressions(
        resource_kind="min(resource_kind)",
        resource_name=f"min({fold('resource_name')})",
        part_nos="sort_array(collect_set(part_no))",
        occurrences="count(*)",
    )
    return resources_df.groupBy("template_id", "key").agg(*map(F.expr, agg_exprs))


def _validate_sets(parsed_parts: DataFrame, parts_by_resource: DataFrame) -> DataFrame:
    """Return each set with its ``factory_id`` and its validation error, if any, in ``problem``."""
    first_part_error = (
        "min_by(concat('part ', part_no, ': ', problem), IF(is_valid, NULL, part_no))"
    )
    is_complete = (
        "max(part_no) = count(*) - 1 AND size(collect_set(part_no)) = count(*)"
    )
    problem = f"""CASE
        WHEN ({is_complete}) IS NOT TRUE THEN 'a part is missing or there twice'
        WHEN min(factory_id) < max(factory_id) THEN 'the parts belong to several factories'
        ELSE {first_part_error} END"""
    duplicate_message = "concat('two resources are ', min(concat(resource_kind, '/', resource_name))) AS clash"
    duplicate_errors = (
        resource_clashes(parts_by_resource)
        .groupBy("template_id")
        .agg(F.expr(duplicate_message))
    )
    return (
        parsed_parts.groupBy("template_id")
        .agg(
            *map(
                F.expr, alias_expressions(factory_id="min(factory_id)", problem=problem)
            )
        )
        .join(duplicate_errors, "template_id", "left")
        .selectExpr("template_id", "factory_id", "coalesce(problem, clash) AS problem")
    )


def _count_per_part(
    parsed_parts: DataFrame,
    resources_df: DataFrame,
    parts_by_resource: DataFrame,
    references: DataFrame,
) -> DataFrame:
    """Union rows labelled by metric name and compute all per-part counts in one aggregation."""
    # Force a sort-merge join: names compress so well that Spark would broadcast millions of them.
    resource_locations = parts_by_resource.select(
        "template_id", "key", "part_nos"
    ).hint("merge")
    dependency_metric = """CASE
        WHEN part_nos IS NULL THEN 'dangling_dependencies'
        WHEN array_contains(part_nos, part_no) THEN 'local_dependencies'
        ELSE 'linked_dependencies' END"""
    dependency_keys = resources_df.selectExpr(*PART_KEY, "explode(needs) AS key")
    duplicates = resources_df.join(
        resource_locations.filter("size(part_nos) > 1"), ["template_id", "key"]
    )
    workflows = resources_df.filter(f"resource_kind = {literal(WORKFLOWS)}").hint(
        "merge"
    )
    resolved_references = references.filter("linked_service IS NOT NULL").join(
        workflows.withColumnRenamed("resource_name", "workflow"),
        ["template_id", "workflow"],
    )
    parameter_count = f"size({json.members('parameters')})"
    metrics = (
        parsed_parts.selectExpr(
            *PART_KEY, "'resource_count' AS name", "size(resource_texts) AS n"
        )
        .union(parsed_parts.selectExpr(*PART_KEY, "'parameter_count'", parameter_count))
        .union(
            dependency_keys.join(
                resource_locations, ["template_id", "key"], "left"
            ).selectExpr(*PART_KEY, dependency_metric, "1")
        )
        .union(duplicates.selectExpr(*PART_KEY, "'clash_count'", "1"))
        .union(resolved_references.selectExpr(*PART_KEY, "'resolved_references'", "1"))
    )
    metric_names = (
        """resource_count parameter_count local_dependencies linked_dependencies
        dangling_dependencies clash_count resolved_references""".split()
    )
    agg_exprs = alias_expressions(
        **{name: f"sum(IF(name = '{name}', n, 0))" for name in metric_names}
    )
    return metrics.groupBy(*PART_KEY).agg(*map(F.expr, agg_exprs))
