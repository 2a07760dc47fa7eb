"""Reconcile two warehouses that are accessible only through their CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.operators.joins import Lookup
from templatelens.session import run_concurrently, stage
from templatelens.sources import profile_exports
from templatelens.sources.profile_exports import COLUMN_KEY
from templatelens.sources.store import Store
from templatelens.warehouses import imports
from templatelens.warehouses.catalogs import find_matched_names
from templatelens.warehouses.profiles import BY_DAY, BY_TIMESTAMP, comparison_key
from templatelens.warehouses.reconciliation import compare_exports

PROFILES = "profiles"

_FILE_KEY = ["file_id", "side"]


def reconcile_folder(folder: str, store: Store) -> DataFrame:
    """Import ``left_objects/``, ``right_tables/`` and ``profiles/``, and compare the two sides.

    Overwrites both catalogs, ``quarantined_lines``, both profiles and both comparisons. Returns the
    number of skipped (header or empty), quarantined and accepted lines in each profile file. An
    accepted line also counts as compared if its table is in both catalogs, and as a mismatch if the
    row counts for its day differ.
    """
    spark = store.spark
    lines, catalogs = run_concurrently(
        spark,
        lambda: profile_exports.read_files(spark, f"{folder}/{PROFILES}"),
        lambda: imports.import_catalogs(
            folder, store, ["left_objects", "right_tables"]
        ),
    )
    parsed_lines = stage(profile_exports.parse_lines(lines))
    profile = imports.publish_profiles(parsed_lines, store)

    def publish_comparison(name: str, grain: str) -> DataFrame:
        comparison = compare_exports(
            profile, find_matched_names(*catalogs.values()), grain
        )
        return store.publish(name, comparison, comparison_key(grain))

    daily_comparison, _ = run_concurrently(
        spark,
        lambda: publish_comparison("exports_by_day", BY_DAY),
        lambda: publish_comparison("exports_by_timestamp", BY_TIMESTAMP),
    )
    count_exprs = dict(
        quarantined_lines="count(problem)",
        accepted_lines="count_if(problem IS NULL)",
        compared_lines="count_if(problem IS NULL AND differs IS NOT NULL)",
        mismatch_lines="count_if(problem IS NULL AND differs)",
    )
    keyed_lines = parsed_lines.selectExpr(
        "*", _day_group(*COLUMN_KEY, f"date({BY_TIMESTAMP})")
    )
    line_counts = (
        Lookup(_get_compared_groups(daily_comparison), ["day_group"])
        .join(keyed_lines, "left", spread_by="line_no")
        .groupBy(*_FILE_KEY)
        .agg(*map(F.expr, alias_expressions(**count_exprs)))
    )
    skipped_expr = "n_lines - quarantined_lines - accepted_lines AS skipped_lines"
    return (
        lines.groupBy(*_FILE_KEY)
        .agg(F.count("*").alias("n_lines"))
        .join(line_counts, _FILE_KEY, "left")
        .fillna(0, list(count_exprs))
        .selectExpr(*_FILE_KEY, skipped_expr, *count_exprs)
    )


def _get_compared_groups(daily_comparison: DataFrame) -> DataFrame:
    """Return each side's compared ``day_group`` keys, with ``differs`` set on any count mismatch."""
    common_columns = ("table_name", "column_name", BY_DAY)
    left = daily_comparison.filter("left_schema IS NOT NULL").selectExpr(
        _day_group("'left'", "NULL", "left_schema", *common_columns), "abs_diff"
    )
    right = daily_comparison.filter("right_schema IS NOT NULL").selectExpr(
        _day_group("'right'", "right_catalog", "right_schema", *common_columns),
        "abs_diff",
    )
    differs = F.expr("any(abs_diff IS DISTINCT FROM 0) AS differs")
    return left.union(right).groupBy("day_group").agg(differs)


def _day_group(*key_exprs: str) -> str:
    """Build the ``day_group`` join key as an array, which makes equality null-safe."""
    return f"array({', '.join(f'string({expr})' for expr in key_exprs)}) AS day_group"
