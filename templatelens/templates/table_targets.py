"""Validate the tables that factories reference against the catalogs of both warehouses.

``known_tables`` holds each table's ``side`` and normalized ``table_schema`` and ``table_name``.
Most factories may use the same table, so plain joins on table name are avoided to prevent skew.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.sql import literal, alias_expressions
from templatelens.functions.text import fold, fold_columns
from templatelens.operators.joins import Lookup
from templatelens.session import stage
from templatelens.templates.connections import DATASET_SERVICE
from templatelens.templates.documents import DATASETS, explode_resources
from templatelens.templates.lineage import leads_to_new_warehouse, build_service_index


def check_datasets(templates: DataFrame, known_tables: DataFrame) -> DataFrame:
    """Assign a migration ``status`` to every dataset whose table name is a literal.

    The first status that applies is used: ``no_connection``, ``not_found`` (missing from the
    connected warehouse), ``on_new`` (connected to the new warehouse), ``can_move`` (the new
    warehouse has a table of the same name) or ``not_migrated``. A dataset without a schema is
    matched on table name alone.
    """
    dataset = json.read(
        "resource",
        dataset="resource_name",
        linked_service=DATASET_SERVICE,
        is_new=DATASET_SERVICE.then(leads_to_new_warehouse),
        target_schema=json.scalar_at("properties.typeProperties.schema"),
        target_table=json.scalar_at("properties.typeProperties.table"),
    )
    datasets = (
        explode_resources(
            templates, DATASETS, f"array({dataset})", services=build_service_index()
        )
        .filter("target_table IS NOT NULL")
        .withColumn("table_schema", F.expr(fold("target_schema")))
        .withColumn("table_name", F.expr(fold("target_table")))
    )
    for grain, join_keys in (
        ("exact", ["table_schema", "table_name"]),
        ("named", ["table_name"]),
    ):
        counts = {
            f"{side}_{grain}": f"count_if(side = '{side}')"
            for side in ("left", "right")
        }
        lookup = Lookup(
            known_tables.groupBy(*join_keys).agg(
                *map(F.expr, alias_expressions(**counts))
            ),
            join_keys,
        )
        datasets = lookup.join(datasets, "left", spread_by="factory_id").fillna(
            0, list(counts)
        )
    own_matches = """CASE is_new
        WHEN true THEN IF(target_schema IS NULL, right_named, right_exact)
        WHEN false THEN IF(target_schema IS NULL, left_named, left_exact) END"""
    status = """CASE
        WHEN is_new IS NULL THEN 'no_connection'
        WHEN own_matches = 0 THEN 'not_found'
        WHEN is_new THEN 'on_new'
        WHEN right_named > 0 THEN 'can_move'
        ELSE 'not_migrated' END"""
    return datasets.selectExpr(
        "*", *alias_expressions(own_matches=own_matches)
    ).selectExpr(
        "factory_id",
        "dataset",
        "linked_service",
        "CASE is_new WHEN true THEN 'right' WHEN false THEN 'left' END AS warehouse",
        "target_schema",
        "target_table",
        "own_matches",
        "right_named AS right_namesakes",
        *alias_expressions(status=status),
    )


def table_usage(
    usage_by_source: Mapping[str, tuple[DataFrame, DataFrame]], known_tables: DataFrame
) -> DataFrame:
    """Count the factories that read and write each cataloged or referenced table name.

    ``usage_by_source`` maps each group of factories to its dataset targets and SQL references.
    ``activities`` counts the activities that use the table. ``status`` is ``unknown`` if neither
    catalog has the table, ``blocks_cutover`` if only the old warehouse does, otherwise ``ready``.

    References whose table is known only at runtime are grouped into one row with a null name and
    the status ``unresolved``. They could target any table, so if any exist, unreferenced tables
    are marked ``no_known_use`` instead of ``unused``.
    """
    dfs = [
        known_tables.filter("table_name IS NOT NULL").selectExpr(
            "table_name", "side AS role"
        )
    ]
    for source, (targets, references) in usage_by_source.items():
        usage_exprs = alias_expressions(
            role="access", user=f"concat({literal(source)}, ':', factory_id)"
        )
        for usage_df in (
            targets.withColumnRenamed("target_table", "table_name"),
            references,
        ):
            dfs.append(
                usage_df.selectExpr(
                    "table_name", *usage_exprs, *fold_columns("workflow", "activity")
                )
            )
    agg_exprs = alias_expressions(
        is_on_left="any(role = 'left')",
        is_on_right="any(role = 'right')",
        reading_factories="count(DISTINCT IF(role = 'read', user, NULL))",
        writing_factories="count(DISTINCT IF(role = 'write', user, NULL))",
        activities="count(DISTINCT user, workflow, activity)",
    )
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    usage_counts = stage(combined_df.groupBy("table_name").agg(*map(F.expr, agg_exprs)))
    unused_status = (
        "unused"
        if usage_counts.filter("table_name IS NULL").isEmpty()
        else "no_known_use"
    )
    status = f"""CASE
        WHEN table_name IS NULL THEN 'unresolved'
        WHEN activities = 0 THEN '{unused_status}'
        WHEN is_on_right THEN 'ready'
        WHEN is_on_left THEN 'blocks_cutover'
        ELSE 'unknown' END"""
    return usage_counts.selectExpr("*", *alias_expressions(status=status))
