"""Exact set similarity join that avoids comparing every pair.

Uses prefix filtering with extended prefixes (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). With items sorted by ascending frequency, two sets that share at least ``a``
items share ``n`` among the first ``size - a + n`` of each. Items are hashed into ``n - 1`` buckets,
so two of those shared items must fall into the same bucket, and that pair becomes the join key.

Very frequent items sort last, so they generate no candidate pairs. A pair of items is selective
even when the vocabulary is small. Larger sets use more buckets, so a bucket holds at most about a
dozen items, which keeps the number of join keys linear in the set size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions, struct
from templatelens.operators.joins import Lookup
from templatelens.session import run_concurrently, stage


def jaccard_similarity_join(
    left_df: DataFrame, right_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join rows whose ``items`` arrays have a Jaccard similarity of at least ``threshold``.

    The arrays must not contain duplicates. Returns the other columns of both sides, plus ``shared``
    (intersection size) and ``total`` (union size). There are no false negatives. Identical sets
    are deduplicated first, so extra copies of a set add no search cost.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 1/2 and at most 1, not {threshold}"
        )
    left_df, right_df = run_concurrently(
        left_df.sparkSession,
        lambda: _stage_with_set_ids(left_df, "left"),
        lambda: _stage_with_set_ids(right_df, "right"),
    )
    left_sets_df = _distinct_sets(left_df, "left")
    right_sets_df = _distinct_sets(right_df, "right")
    all_items_df = left_sets_df.union(right_sets_df).selectExpr(
        "explode(left_items) AS item"
    )
    frequency_lookup = Lookup(
        all_items_df.groupBy("item").agg(F.count("*").alias("frequency")), ["item"]
    )

    def meets_threshold(numerator: str, denominator: str) -> str:
        return f"{numerator} >= {_ceil_fraction(denominator, threshold)}"

    similar_pairs_df = (
        _keys(left_sets_df, "left", frequency_lookup, threshold)
        .join(
            _keys(right_sets_df, "right", frequency_lookup, threshold).hint("merge"),
            "key",
        )
        .filter(
            meets_threshold(
                "least(left_size, right_size)", "greatest(left_size, right_size)"
            )
        )
        .select("left_set", "right_set")
        .distinct()
        .join(left_sets_df, "left_set")
        .join(right_sets_df, "right_set")
        .selectExpr(
            "*", "bigint(size(array_intersect(left_items, right_items))) AS shared"
        )
        .selectExpr("*", "size(left_items) + size(right_items) - shared AS total")
        .filter(meets_threshold("shared", "total"))
        .select("left_set", "right_set", "shared", "total")
    )
    return (
        similar_pairs_df.join(left_df, "left_set")
        .join(right_df, "right_set")
        .drop("left_set", "right_set", "left_items", "right_items")
    )


def _stage_with_set_ids(df: DataFrame, side: str) -> DataFrame:
    set_exprs = {
        f"{side}_set": "unhex(sha1(to_json(sort_array(items))))",
        f"{side}_items": "items",
    }
    return stage(df.selectExpr("* EXCEPT (items)", *alias_expressions(**set_exprs)))


def _distinct_sets(df: DataFrame, side: str) -> DataFrame:
    return df.select(f"{side}_set", f"{side}_items").dropDuplicates([f"{side}_set"])


def _keys(
    sets_df: DataFrame, side: str, frequency_lookup: Lookup, threshold: Fraction
) -> DataFrame:
    """Generate each set's join keys, both as the smaller and as the larger set of a pair.

    The smaller set must share a larger fraction of its items, and its size sets the bucket count.
    """
    set_id_col = f"{side}_set"
    size_col = f"{side}_size"
    other_side = "right" if side == "left" else "left"
    min_match_size = _ceil_fraction(size_col, threshold)
    prefix_specs = ", ".join(
        struct(
            smaller=f"'{smaller_side}'",
            classes=_bucket_count(smaller_size),
            overlap=min_overlap,
        )
        for smaller_side, smaller_size, min_overlap in (
            (side, size_col, _ceil_fraction(size_col, 2 * threshold / (1 + threshold))),
            (other_side, size_col, min_match_size),
            (other_side, min_match_size, min_match_size),
        )
    )
    items_df = sets_df.selectExpr(
        set_id_col,
        f"size({side}_items) AS {size_col}",
        f"explode({side}_items) AS item",
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY {set_id_col} ORDER BY frequency, item)"
    )
    return (
        frequency_lookup.join(items_df, spread_by=set_id_col)
        .selectExpr("*", f"{rank_expr} AS rank")
        .selectExpr("*", f"inline(array_distinct(array({prefix_specs})))")
        .filter(f"rank <= {size_col} - overlap + classes + 1")
        .groupBy(
            set_id_col,
            size_col,
            "smaller",
            "classes",
            F.expr("pmod(xxhash64(item), classes)"),
        )
        .agg(F.collect_list("item").alias("classmates"))
        .selectExpr("*", "explode(classmates) AS first")
        .selectExpr("*", "explode(classmates) AS second")
        .filter(f"first < second OR {size_col} = 1")
        .selectExpr(
            set_id_col, size_col, "xxhash64(smaller, classes, first, second) AS key"
        )
    )


def _ceil_fraction(size_expr: str, fraction: Fraction) -> str:
    """Build an expression for ``ceil(size_expr * fraction)`` using integer arithmetic."""
    return f"(({size_expr} * {fraction.numerator}L + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _bucket_count(size_expr: str) -> str:
    """Build the bucket count expression: 1 below 16 items, then doubling at each power of two."""
    return f"shiftleft(1, greatest(length(bin({size_expr})) - 4, 0))"
