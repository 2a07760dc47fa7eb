"""Track changes between a factory's consecutive well-formed (``is_sound``) templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.arrays import flat_map
from templatelens.functions.sql import alias_expressions, struct, unpack
from templatelens.functions.text import fold
from templatelens.operators.sequences import with_sequence_neighbours
from templatelens.session import stage
from templatelens.templates.activities import copy_attributes_expr
from templatelens.templates.documents import WORKFLOWS, of_kind, resource_key

PAIR_COLUMNS = ("factory_id", "left_template_id", "right_template_id")


def with_predecessors(templates: DataFrame) -> DataFrame:
    """Pair every template (right) with its predecessor (left, or null) as :data:`PAIR_COLUMNS`.

    ``position`` is its position in the factory's history and ``group_size`` that history's length.
    """
    ids = templates.select("factory_id", "template_id")
    return with_sequence_neighbours(ids, ["factory_id"], "template_id").selectExpr(
        "factory_id",
        "previous.template_id AS left_template_id",
        "template_id AS right_template_id",
        "position",
        "group_size",
    )


def pair_consecutive_templates(templates: DataFrame) -> DataFrame:
    """Return each factory's consecutive templates as :data:`PAIR_COLUMNS`, older on the left."""
    return (
        with_predecessors(templates)
        .filter("left_template_id IS NOT NULL")
        .select(*PAIR_COLUMNS)
    )


def explode_pair_sides(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into two rows, adding ``is_left`` and the join key ``template_id``."""
    return pairs.selectExpr(
        "*",
        "stack(2, left_template_id, true, right_template_id, false) AS (template_id, is_left)",
    )


def resource_history(templates: DataFrame) -> DataFrame:
    """Return one row per resource version: consecutive templates in which its text is unchanged.

    Consecutive templates are compared by their digests first, so only the changes are sorted
    rather than every resource of every template.
    """
    digests = _stage_resource_digests(templates)
    change_events = stage(
        _with_changes(with_predecessors(digests), digests)
        .selectExpr("*", "inline(changes)")
        .selectExpr(
            "factory_id",
            *alias_expressions(
                resource_kind="coalesce(new, old).resource_kind",
                resource_name="coalesce(new, old).resource_name",
                template_id="right_template_id",
                template_no="position",
                template_total="group_size",
                is_present="new IS NOT NULL",
            ),
        )
    )
    key_columns = ["factory_id", "resource_kind", "resource_name"]
    return (
        with_sequence_neighbours(
            change_events,
            key_columns,
            "template_id",
            ["template_no", "is_present"],
            "is_present",
        )
        .filter("is_present")
        .selectExpr(
            *key_columns,
            *alias_expressions(
                version_no="int(position)",
                from_template_id="template_id",
                to_template_id="next.template_id",
                template_count="coalesce(next.template_no, template_total + 1) - template_no",
                end_reason="CASE next.is_present WHEN true THEN 'changed'"
                " WHEN false THEN 'removed' END",
            ),
        )
    )


def compare_copy_columns(templates: DataFrame) -> DataFrame:
    """Report the wide copy table's shared, added and removed columns per consecutive pair."""
    attributes = flat_map(
        of_kind(WORKFLOWS), "r", f"{copy_attributes_expr('r.resource')}.attribute"
    )
    attributes_df = stage(
        templates.selectExpr(
            "factory_id", "template_id", *alias_expressions(attributes=attributes)
        )
    )
    counts = alias_expressions(
        left_uses="count_if(is_left)", right_uses="count_if(NOT is_left)"
    )
    presence = """CASE
        WHEN right_uses = 0 THEN 'left_only' WHEN left_uses = 0 THEN 'right_only' ELSE 'both' END"""
    return (
        explode_pair_sides(pair_consecutive_templates(attributes_df))
        # Force a sort-merge join: the names' small compressed size could trigger a broadcast.
        .join(attributes_df.drop("factory_id").hint("merge"), "template_id")
        .selectExpr(*PAIR_COLUMNS, "is_left", "explode(attributes) AS attribute")
        .groupBy(*PAIR_COLUMNS, F.expr(fold("attribute")).alias("column_name"))
        .agg(*map(F.expr, counts))
        .selectExpr(
            *PAIR_COLUMNS,
            "column_name",
            *alias_expressions(presence=presence),
            "left_uses",
            "right_uses",
        )
    )


def _stage_resource_digests(templates: DataFrame) -> DataFrame:
    """Stage ``digests``, a per-template map from each resource key to a hash of its text."""
    digest = struct(
        resource_kind="r.resource_kind",
        resource_name=fold("r.resource_name"),
        index="i",
        hash="unhex(sha2(r.resource, 256))",
    )
    entry = struct(key=resource_key("r.resource_kind", "r.resource_name"), value=digest)
    digests = f"map_from_entries(transform(resources, (r, i) -> {entry}))"
    return stage(
        templates.selectExpr(
            "factory_id", "template_id", *alias_expressions(digests=digests)
        )
    )


def _with_changes(pairs: DataFrame, digests: DataFrame) -> DataFrame:
    """Add ``changes``: the ``(old, new)`` digests of each resource that differs within a pair."""
    for side in ("left", "right"):
        side_digests = digests.selectExpr(
            f"template_id AS {side}_template_id", f"digests AS {side}_map"
        )
        pairs = pairs.join(side_digests, f"{side}_template_id", "left")
    digest_pairs = """map_zip_with(
        coalesce(left_map, map()),
        coalesce(right_map, map()),
        (key, old, new) -> struct(old, new))"""
    changes = (
        f"filter(map_values({digest_pairs}), c -> NOT (c.old.hash <=> c.new.hash))"
    )
    return pairs.selectExpr(
        "* EXCEPT (left_map, right_map)", unpack(struct(changes=changes))
    )
