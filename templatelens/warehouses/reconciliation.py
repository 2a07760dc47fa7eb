"""Reconcile two warehouses by their daily row counts, and compute the date ranges to reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.operators.joins import Lookup
from templatelens.operators.sequences import with_consecutive_day_run
from templatelens.session import run_concurrently
from templatelens.sources.profile_exports import COLUMN_KEY
from templatelens.sources.store import Store
from templatelens.warehouses import profiles
from templatelens.warehouses.catalogs import PAIR_KEY, Warehouse, compare_by_name
from templatelens.warehouses.date_columns import date_column_pairs, profile_targets
from templatelens.warehouses.profiles import BY_DAY, BY_TIMESTAMP
from templatelens.warehouses.rows import union_sides


def reconcile(left: Warehouse, right: Warehouse, store: Store) -> DataFrame:
    """Run a full reconciliation, write each result to ``store`` and return the daily comparison.

    Overwrites ``table_comparison``, ``chosen_date_columns``, ``left_profile``, ``right_profile``,
    ``comparison_by_timestamp`` and ``comparison_by_day``, and checks each for duplicate keys.
    """

    def compare_contents() -> DataFrame:
        best_columns = profile_targets(left, right).filter("is_best")
        targets = store.publish("chosen_date_columns", best_columns, COLUMN_KEY)
        rows = union_sides(left.rows, right.rows)
        profile = profiles.profile_rows(rows, targets, targets_are_stored=True)
        return _publish_counts(profile, store)[0]

    daily_comparison, _ = run_concurrently(
        store.spark,
        compare_contents,
        lambda: store.publish(
            "table_comparison", compare_by_name(left, right), PAIR_KEY
        ),
    )
    return daily_comparison


def reconcile_all_columns(left: Warehouse, right: Warehouse, store: Store) -> DataFrame:
    """Reconcile on every common date column, and return each column's verdict.

    Overwrites ``date_column_pairs``, both profiles, both comparisons and ``column_verdicts``, and
    checks each for duplicate keys. The ``gap`` for a day or value is the maximum count difference
    across its schema pairs. The verdict is ``days_differ``, ``times_differ`` (only the times of day
    differ) or ``equal``.
    """

    def compare_contents() -> list[DataFrame]:
        rows = union_sides(left.rows, right.rows)
        return _publish_counts(
            profiles.profile_rows(rows, profile_targets(left, right)), store
        )

    column_pairs = date_column_pairs(left, right)
    key_columns = ["table_name", "column_name"]
    (daily_comparison, timestamp_comparison), _ = run_concurrently(
        store.spark,
        compare_contents,
        lambda: store.publish(
            "date_column_pairs", column_pairs, [*PAIR_KEY, "column_name"]
        ),
    )

    def aggregate_by_column(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *map(F.expr, alias_expressions(**agg_exprs))
        )

    row_totals = aggregate_by_column(
        store.table("left_profile")
        .read()
        .unionByName(store.table("right_profile").read()),
        is_best="any(is_best)",
        left_total="sum(IF(side = 'left', row_count, 0))",
        right_total="sum(IF(side = 'right', row_count, 0))",
    )
    daily_stats = aggregate_by_column(
        _compute_max_diffs(daily_comparison, BY_DAY),
        day_count="count(*)",
        mismatch_days="count_if(gap > 0)",
        day_gap="sum(gap)",
        first_mismatch_day="min(IF(gap > 0, value_day, NULL))",
        last_mismatch_day="max(IF(gap > 0, value_day, NULL))",
    )
    timestamp_stats = aggregate_by_column(
        _compute_max_diffs(timestamp_comparison, BY_TIMESTAMP),
        value_count="count(*)",
        mismatch_values="count_if(gap > 0)",
        value_gap="sum(gap)",
    )
    verdict_expr = """CASE WHEN mismatch_days > 0 THEN 'days_differ'
        WHEN mismatch_values > 0 THEN 'times_differ' ELSE 'equal' END"""
    range_columns = ("first_mismatch_day", "last_mismatch_day")
    verdicts = (
        row_totals.join(daily_stats, key_columns)
        .join(timestamp_stats, key_columns)
        .selectExpr(
            f"* EXCEPT ({', '.join(range_columns)})",
            *range_columns,
            *alias_expressions(verdict=verdict_expr),
        )
    )
    return store.publish("column_verdicts", verdicts, key_columns)


def publish_side_profiles(
    profile: DataFrame, store: Store, check_keys: bool = True
) -> DataFrame:
    """Store a profile as ``left_profile`` and ``right_profile``, and return their union as stored.

    With ``check_keys``, values that have more than one count are reported as duplicate keys.
    """
    key_columns = [*COLUMN_KEY, BY_TIMESTAMP] if check_keys else []

    def publish_side(side: str) -> DataFrame:
        return store.publish(
            f"{side}_profile", profile.filter(f"side = '{side}'"), key_columns
        )

    left, right = run_concurrently(
        store.spark, lambda: publish_side("left"), lambda: publish_side("right")
    )
    return left.unionByName(right)


def compare_best_columns(
    left: Warehouse, right: Warehouse, grain: str = BY_DAY
) -> DataFrame:
    """Compute one :func:`reconcile` comparison directly at ``grain``, without storing it."""
    targets = profile_targets(left, right).filter("is_best")
    profile = profiles.profile_rows(union_sides(left.rows, right.rows), targets, grain)
    return profiles.compare_sides(profile, grain)


def compare_exports(
    profile: DataFrame, matched_names: DataFrame, grain: str
) -> DataFrame:
    """Compare externally computed profiles for the tables present in both warehouses."""
    counts = profiles.sum_counts(profile, grain)
    matched_counts = Lookup(matched_names, ["table_name"]).join(
        counts, "left_semi", spread_by=grain
    )
    return profiles.compare_sides(matched_counts, grain)


def find_mismatching_tables(daily_comparison: DataFrame) -> DataFrame:
    """Return each mismatching table with its number of mismatching days; null counts as one day."""
    return (
        daily_comparison.filter("abs_diff > 0")
        .select("table_name", BY_DAY)
        .distinct()
        .groupBy("table_name")
        .agg(F.count("*").alias("mismatch_days"))
    )


def reload_ranges(daily_comparison: DataFrame) -> DataFrame:
    """Merge consecutive mismatching days into ranges to reload, each with its worst day.

    A day's ``gap`` is the maximum count difference across its schema pairs, not their sum.
    """
    key_columns = ["table_name", "column_name"]
    daily_diffs = _compute_max_diffs(
        daily_comparison.filter("abs_diff > 0 AND value_day IS NOT NULL"), BY_DAY
    )
    agg_exprs = alias_expressions(
        first_day="min(value_day)",
        last_day="max(value_day)",
        day_count="count(*)",
        total_gap="sum(gap)",
        worst_day="min(struct(-gap, value_day)).value_day",
    )
    return (
        with_consecutive_day_run(daily_diffs, key_columns, BY_DAY)
        .groupBy(*key_columns, "run")
        .agg(*map(F.expr, agg_exprs))
        .drop("run")
    )


def _publish_counts(profile: DataFrame, store: Store) -> list[DataFrame]:
    """Store a timestamp-level profile and its comparisons by day and by timestamp."""

    def publish_comparison(name: str, counts: DataFrame, grain: str) -> DataFrame:
        comparison = profiles.compare_sides(counts, grain)
        return store.publish(name, comparison, profiles.comparison_key(grain))

    stored_profile = publish_side_profiles(profile, store)
    return run_concurrently(
        store.spark,
        lambda: publish_comparison(
            "comparison_by_day", profiles.sum_counts(stored_profile, BY_DAY), BY_DAY
        ),
        lambda: publish_comparison(
            "comparison_by_timestamp", stored_profile, BY_TIMESTAMP
        ),
    )


def _compute_max_diffs(comparison: DataFrame, grain: str) -> DataFrame:
    return comparison.groupBy("table_name", "column_name", grain).agg(
        F.max("abs_diff").alias("gap")
    )
