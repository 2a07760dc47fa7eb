"""Diff snapshots across all shredded tables, by row key and column."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import flat_map, index, lookup
from templatelens.functions.sql import (
    let,
    literal,
    literals,
    alias_expressions,
    struct,
    unpack,
)
from templatelens.functions.text import fold, name_list
from templatelens.operators import diff
from templatelens.operators.fetching import ORIGIN_COLUMN, fetch_rows_by_key, origin
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store
from templatelens.templates.activities import with_trees
from templatelens.templates.archive import SnapshotArchive
from templatelens.templates.documents import (
    DATAFLOWS,
    DATASETS,
    GLOBAL_PARAMETERS,
    TRIGGERS,
    WORKFLOWS,
    parse_resource_texts,
    with_kind_arrays,
    with_resource_arrays,
)
from templatelens.templates.history import (
    PAIR_COLUMNS,
    explode_pair_sides,
    pair_consecutive_templates,
)
from templatelens.templates.shredded import TABLES, ShreddedTable, stage_for_shredding

# Captures the scalar in compact JSON that an activity or step uses to reference any resource.
_REFERENCE_PATTERN = r'"referenceName":("(?:[^"\\]++|\\.)*+"|[-+.\w]++)'
_TABLE_GROUPS = 7
_SIDE_STRUCT = f"struct({', '.join(PAIR_COLUMNS)}, is_left)"
_DIFFERENCE_COLUMNS = (
    "table_name",
    "array_join(row_key, '|', '') AS row_key",
    "diff_type",
    "column_name",
    "left_value",
    "right_value",
)


def compare_successive(templates: DataFrame) -> DataFrame:
    """Diff each sound template against the previous one from the same factory."""
    hashed_templates = _with_digests(templates)
    return _compare_pairs(
        hashed_templates, pair_consecutive_templates(hashed_templates)
    )


def compare_two(templates: DataFrame, left_id: int, right_id: int) -> DataFrame:
    """Diff any two sound templates, reporting the results under the right template's factory."""
    validate_template_ids(left_id, right_id)
    hashed_templates = _with_digests(
        templates.filter(F.col("template_id").isin(left_id, right_id))
    )
    return _compare_pairs(
        hashed_templates, _single_pair(hashed_templates, left_id, right_id)
    )


def compare_archived(
    archive: SnapshotArchive, left_id: int, right_id: int
) -> DataFrame:
    """Diff two archived snapshots like :func:`compare_two`, without shredding them again."""
    validate_template_ids(left_id, right_id)
    pair = _single_pair(archive.snapshots(), left_id, right_id)
    return compare_archived_pairs(
        archive, pair, only=f"template_id IN ({left_id}, {right_id})"
    )


def compare_archived_pairs(
    archive: SnapshotArchive, pairs: DataFrame, only: str = "true"
) -> DataFrame:
    """Diff ``pairs`` of archived snapshots, reading the rows that match the ``only`` predicate."""
    selection = archive.select(explode_pair_sides(pairs))
    return _diff_all_tables(
        pairs.sparkSession,
        lambda table: selection.in_folders(table.name).filter(only),
        lambda records: records.join(selection.snapshots, ["template_id", "load_id"]),
    )


def validate_template_ids(left_id: int | None, right_id: int | None) -> None:
    """Raise ``ValueError`` if the template ids are null, non-positive or equal."""
    if (
        left_id is None
        or right_id is None
        or min(left_id, right_id) <= 0
        or left_id == right_id
    ):
        raise ValueError(
            f"need two different positive template ids, got {left_id} and {right_id}"
        )


def publish_differences(differences: DataFrame, store: Store) -> DataFrame:
    """Write differences partitioned by table, with each pair's rows sorted by key and column."""
    sorted_differences = differences.repartition(*PAIR_COLUMNS).sortWithinPartitions(
        "table_name", *PAIR_COLUMNS, "row_key", "column_name"
    )
    return store.table("snapshot_differences").replace(
        sorted_differences, partition_by=["table_name"]
    )


def summarize_differences(differences: DataFrame) -> DataFrame:
    """Count the added, removed and changed cells for each pair and table with differences."""
    is_changed = f"diff_type = '{diff.CHANGED}'"
    agg_exprs = alias_expressions(
        added_cells=f"count_if(diff_type = '{diff.LEFT_MISSING}')",
        removed_cells=f"count_if(diff_type = '{diff.RIGHT_MISSING}')",
        changed_cells=f"count_if({is_changed})",
        changed_columns=name_list(
            f"IF({is_changed}, column_name, NULL)", distinct=True
        ),
    )
    return differences.groupBy(*PAIR_COLUMNS, "table_name").agg(*map(F.expr, agg_exprs))


def _single_pair(templates: DataFrame, left_id: int, right_id: int) -> DataFrame:
    if templates.filter(F.col("template_id").isin(left_id, right_id)).count() != 2:
        raise LookupError(
            f"templates {left_id} and {right_id} must both exist and be sound"
        )
    return templates.filter(F.col("template_id") == right_id).select(
        "factory_id",
        F.lit(left_id).cast("bigint").alias("left_template_id"),
        F.col("template_id").alias("right_template_id"),
    )


def _compare_pairs(hashed_templates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Diff template pairs, shredding only the resources whose digests differ.

    Successive exports share most of their resources, so this skips most of the work.
    """
    changed = stage_for_shredding(_select_changed_resources(hashed_templates, pairs))
    changed_with_context = with_kind_arrays(
        changed.selectExpr(
            "template_id", "parameters", "concat(resources, context) AS resources"
        )
    )
    return _diff_all_tables(
        hashed_templates.sparkSession,
        lambda table: table.build(changed_with_context if table.looks_up else changed),
        lambda records: records.select("*", "template_id.*"),
    )


def _with_digests(templates: DataFrame) -> DataFrame:
    """Stage templates with hashes of their ``root`` parameters and each resource's ``own`` text.

    A resource's ``digest`` also covers everything its rows look up, and ``needs`` holds the array
    positions of the datasets it references. This is the only time the documents are parsed.
    """
    joined_references = f"array_join(regexp_extract_all(r.resource, {literal(_REFERENCE_PATTERN)}, 1), ',')"
    reference_names = let(
        "listed",
        json.to_node(f"concat('[', {joined_references}, ']')"),
        json.elements("listed"),
    )
    dataset_position = lookup("datasets", fold(json.scalar("name")))
    dependency_positions = f"""IF(r.resource_kind IN ({literals([WORKFLOWS, DATAFLOWS])}),
        array_compact(array_distinct(transform({reference_names}, name -> {dataset_position}))), array())"""
    digest = f"""xxhash64(hashes[i], transform(needs, n -> hashes[n]),
        IF(r.resource_kind IN ({literals([TRIGGERS, GLOBAL_PARAMETERS])}), root, NULL))"""
    digest_entry = let(
        "needs",
        dependency_positions,
        struct(own="hashes[i]", digest=digest, needs="needs", place="i"),
    )
    digests = struct(
        root="root", parts=f"transform(resource_texts, (r, i) -> {digest_entry})"
    )
    index_entry = struct(key=fold("r.resource_name"), value="i")
    index_entry = f"IF(r.resource_kind = {literal(DATASETS)}, {index_entry}, NULL)"
    index_entries = f"array_compact(transform(resource_texts, (r, i) -> {index_entry}))"
    digests = let("datasets", index(index_entries), digests)
    digests = let(
        "hashes", "transform(resource_texts, r -> xxhash64(r.resource))", digests
    )
    digests = let("root", "xxhash64(parameters)", digests)
    passthrough_columns = ("factory_id", "template_id", "parameters", "resource_texts")
    return stage(
        templates.selectExpr(*passthrough_columns, *alias_expressions(digests=digests))
    )


def _select_changed_resources(
    hashed_templates: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each side of each pair as a separate template containing only the changed resources.

    ``context`` is identical on both sides. It holds the unchanged resources that look up something
    that changed, plus the unchanged datasets referenced by those or by the changed resources.
    """
    digests = hashed_templates.select(
        "template_id", F.struct("digests.*", origin(hashed_templates))
    )
    for side in ("left", "right"):
        side_digests = digests.toDF(f"{side}_template_id", f"{side}_side")
        pairs = pairs.join(side_digests, f"{side}_template_id")

    def filter_unmatched(this_side: str, other_side: str, field: str) -> str:
        unmatched = (
            f"array_except({this_side}.parts.{field}, {other_side}.parts.{field})"
        )
        return let(
            "few",
            unmatched,
            f"filter({this_side}.parts, p -> array_contains(few, p.{field}))",
        )

    def get_affected_hashes(this_side: str, other_side: str) -> str:
        hashes_with_dependencies = (
            f"array_append(transform(p.needs, n -> {this_side}.parts[n].own), p.own)"
        )
        return flat_map(
            filter_unmatched(this_side, other_side, "digest"),
            "p",
            hashes_with_dependencies,
        )

    affected_hashes = f"array_union({get_affected_hashes('this', 'that')}, {get_affected_hashes('that', 'this')})"
    context_positions = "filter(this.parts, p -> array_contains(shared, p.own)).place"
    selection_expr = struct(
        changed=f"{filter_unmatched('this', 'that', 'own')}.place",
        context=let(
            "shared", "array_intersect(wanted, that.parts.own)", context_positions
        ),
        differs="size(wanted) > 0 OR this.root <> that.root",
    )
    sides = (
        explode_pair_sides(pairs)
        .selectExpr("*", "IF(is_left, left_side, right_side) AS this")
        .selectExpr("*", "IF(is_left, right_side, left_side) AS that")
        .selectExpr("*", unpack(let("wanted", affected_hashes, selection_expr)))
        .filter("differs")
        .selectExpr(
            "template_id",
            "changed",
            "context",
            f"this.{ORIGIN_COLUMN}",
            *alias_expressions(side=_SIDE_STRUCT),
        )
    )
    projection = alias_expressions(
        template_id="side",
        parameters="parameters",
        resource_texts="transform(changed, i -> resource_texts[i])",
        context=parse_resource_texts("transform(context, i -> resource_texts[i])"),
    )
    pruned_templates = fetch_rows_by_key(
        hashed_templates, sides, "template_id", lambda df: df.selectExpr(*projection)
    )
    return with_trees(with_resource_arrays(pruned_templates)).hint("rebalance")


def _diff_all_tables(
    spark: SparkSession,
    load_table: Callable[[ShreddedTable], DataFrame],
    add_pair_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Diff all tables, using callbacks to load each one and add the pair columns and ``is_left``.

    Tables are batched into small groups that share a shuffle. A single plan for all tables would be
    slow to optimise, and every task would have to load the whole plan.
    """

    def diff_table_group(tables: Sequence[ShreddedTable]) -> DataFrame:
        record_dfs, column_map_entries = [], []
        for table in tables:
            df = load_table(table)
            id_columns = [
                column for column in ("template_id", "load_id") if column in df.columns
            ]
            if value_columns := [
                c for c in df.columns if c not in (*id_columns, *table.key)
            ]:
                record_exprs = diff.record_exprs(df, table.key, value_columns)
                record_dfs.append(
                    df.selectExpr(
                        *id_columns, *record_exprs, f"'{table.name}' AS table_name"
                    )
                )
                column_map_entries.append(
                    f"'{table.name}', array({literals(value_columns)})"
                )
        records = add_pair_columns(reduce(DataFrame.union, record_dfs))
        column_names_expr = f"map({', '.join(column_map_entries)})[table_name]"
        cell_diffs = diff.diff_records(
            records, [*PAIR_COLUMNS, "table_name"], column_names_expr
        )
        return stage(cell_diffs.selectExpr(*PAIR_COLUMNS, *_DIFFERENCE_COLUMNS))

    groups = (TABLES[offset::_TABLE_GROUPS] for offset in range(_TABLE_GROUPS))
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(diff_table_group, g) for g in groups)),
    )
