"""Locate differences between two warehouses using key range digests, without moving their rows.

First the shared *layout* is determined: the tables and columns present on both sides. Each side
then hashes its own rows. A key's digest combines a 128-bit hash of the key with a hash of the key,
column and value of every shared cell, and a range's digest combines those of its keys. Hashes are
combined with XOR, so digests are order-independent and narrow ranges roll up into wider ones. The
hashes are not cryptographic: they detect accidental differences, not tampering.

The two hash trees are compared top-down, descending only into ranges that differ. The comparison
covers the same tables, columns, rows and values as ``contents.find_row_differences``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import let, alias_expressions, struct, unpack
from templatelens.operators.joins import Lookup
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store
from templatelens.warehouses.contents import find_differing_cells
from templatelens.warehouses.rows import (
    union_sides,
    collect_column_names,
    folded_cells,
    label_side,
)

RANGE_WIDTHS = (100, 10_000, 1_000_000)
SIDES = ("left", "right")

_RANGE_KEY = ["table_name", "range_width", "range_no"]
_DIGEST_HALVES = {"high": 1, "low": 2}


def layout(rows: DataFrame) -> DataFrame:
    """Return the normalized ``table_name`` and ``columns`` of a warehouse's non-empty tables."""
    return collect_column_names(label_side(rows, "any"), ["table_name"])


def find_shared_layout(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the tables in both :func:`layout` results with their common ``columns``, if any."""
    joined = left.join(right.withColumnRenamed("columns", "others"), "table_name")
    return joined.selectExpr(
        "table_name", "array_intersect(columns, others) AS columns"
    )


def compute_range_digests(
    rows: DataFrame, shared_layout: DataFrame, widths: Sequence[int] = RANGE_WIDTHS
) -> DataFrame:
    """Compute one warehouse's ``key_count`` and ``digest`` per shared table, width and range.

    ``range_no`` is the key divided by ``range_width`` and rounded down; the null key has its own
    range. Cells are hashed map-side, so their values are never shuffled.
    """
    _validate_widths(widths)

    def build_hash_exprs(*values: str) -> dict[str, str]:
        return {
            half: f"xxhash64({seed}, {', '.join(values)})"
            for half, seed in _DIGEST_HALVES.items()
        }

    cell_hash = struct(
        column="xxhash64(c.name)", **build_hash_exprs("row_key", "c.name", "c.value")
    )
    cell_exprs = alias_expressions(
        cells=f"transform({folded_cells()}, c -> {cell_hash})"
    )
    hashed_rows = label_side(rows, "any").selectExpr(
        "table_name", "row_key", "row_id", *cell_exprs
    )
    hashed_columns = shared_layout.selectExpr(
        "table_name", "transform(columns, c -> xxhash64(c)) AS columns"
    )
    digest_exprs = {
        half: f"aggregate(compared.{half}, {key_hash}, (so_far, next) -> so_far ^ next)"
        for half, key_hash in build_hash_exprs("row_key").items()
    }
    shared_cells = "filter(cells, c -> array_contains(columns, c.column))"
    key_digests = (
        Lookup(hashed_columns, ["table_name"])
        .join(hashed_rows, spread_by="row_id")
        .selectExpr(
            "* EXCEPT (cells)",
            unpack(let("compared", shared_cells, struct(**digest_exprs))),
        )
        .groupBy("table_name", "row_key")
        .agg(
            F.lit(1).alias("key_count"),
            *(F.max_by(h, "row_id").alias(h) for h in _DIGEST_HALVES),
        )
    )
    leaves = _roll_up_ranges(
        key_digests, {widths[0]: _range_number("row_key", widths[0])}
    )
    tree = _roll_up_ranges(
        leaves, {w: _range_number("range_no", w // widths[0]) for w in widths}
    )
    return tree.selectExpr(
        *_RANGE_KEY, "key_count", "format_string('%016x%016x', high, low) AS digest"
    )


def find_differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two stored :func:`compute_range_digests` results and return the differing ranges.

    The result covers all widths. A side with no keys in a range has a count of 0 and a null digest.
    Narrower ranges are compared only within the wider ones that differ.
    """
    stored_widths = [
        df.agg(F.collect_set("range_width")).first()[0] for df in (left, right)
    ]
    widths = sorted({*stored_widths[0], *stored_widths[1]}) or RANGE_WIDTHS
    if any(
        side_widths and sorted(side_widths) != widths for side_widths in stored_widths
    ):
        raise ValueError(
            f"the two sides were digested with different widths: {stored_widths}"
        )
    labelled = (
        df.withColumn("side", F.lit(side)) for df, side in zip((left, right), SIDES)
    )
    digests = DataFrame.unionByName(*labelled)
    mismatches_by_level = [
        _filter_digest_mismatches(digests.filter(f"range_width = {widths[-1]}"))
    ]
    for parent_width, width in pairwise(reversed(widths)):
        level = digests.filter(f"range_width = {width}")
        parent_range = _range_number("range_no", parent_width // width)
        mismatches_by_level.append(
            _filter_digest_mismatches(
                _filter_to_ranges(
                    level, parent_range, mismatches_by_level[-1], spread_by="range_no"
                )
            )
        )
    return reduce(DataFrame.union, mismatches_by_level)


def publish_digests(
    left_rows: DataFrame,
    right_rows: DataFrame,
    store: Store,
    widths: Sequence[int] = RANGE_WIDTHS,
) -> None:
    """Overwrite the ``left_digests`` and ``right_digests`` tables, which contain no cell values."""
    shared_layout = stage(find_shared_layout(layout(left_rows), layout(right_rows)))

    def publish_side(side: str, rows: DataFrame) -> None:
        digests = compute_range_digests(rows, shared_layout, widths)
        store.table(f"{side}_digests").replace(digests, partition_by=["range_width"])

    run_concurrently(
        store.spark,
        lambda: publish_side("left", left_rows),
        lambda: publish_side("right", right_rows),
    )


def compare_stored(store: Store) -> DataFrame:
    """Run :func:`find_differing_ranges` on the two tables written by :func:`publish_digests`."""
    return find_differing_ranges(
        *(store.table(f"{side}_digests").read() for side in SIDES)
    )


def find_differences_in_ranges(
    ranges: DataFrame,
    shared_layout: DataFrame,
    left_rows: DataFrame,
    right_rows: DataFrame,
) -> DataFrame:
    """Find all differing cells by comparing only the rows in the narrowest differing ranges."""
    (width,) = ranges.selectExpr("coalesce(min(range_width), 1)").first()
    leaves = ranges.filter(f"range_width = {width}")
    rows = _filter_to_ranges(
        union_sides(left_rows, right_rows),
        _range_number("row_key", width),
        leaves,
        "row_id",
    )
    columns = shared_layout.selectExpr("table_name", "explode(columns) AS column_name")
    return find_differing_cells(rows, Lookup(columns, columns.columns))


def _validate_widths(widths: Sequence[int]) -> None:
    if (
        not widths
        or widths[0] < 1
        or any(width <= prev or width % prev for prev, width in pairwise(widths))
    ):
        raise ValueError(
            f"each width must be a larger multiple of the one before, got {widths}"
        )


def _range_number(column: str, width: int) -> str:
    return f"{column} DIV {width} - IF({column} % {width} < 0, 1, 0)"


def _roll_up_ranges(digests: DataFrame, range_by_width: dict[int, str]) -> DataFrame:
    ranges = (
        struct(range_width=f"{width}L", range_no=expr)
        for width, expr in range_by_width.items()
    )
    return (
        digests.selectExpr(
            "table_name",
            f"inline(array({', '.join(ranges)}))",
            "key_count",
            *_DIGEST_HALVES,
        )
        .groupBy(*_RANGE_KEY)
        .agg(
            F.sum("key_count").alias("key_count"),
            *(F.bit_xor(h).alias(h) for h in _DIGEST_HALVES),
        )
    )


def _filter_digest_mismatches(digests: DataFrame) -> DataFrame:
    count_exprs = {
        f"{side}_keys": f"sum(IF(side = '{side}', key_count, 0))" for side in SIDES
    }
    digest_exprs = {
        f"{side}_digest": f"max(IF(side = '{side}', digest, NULL))" for side in SIDES
    }
    comparison = digests.groupBy(*_RANGE_KEY).agg(
        *map(F.expr, alias_expressions(**count_exprs, **digest_exprs))
    )
    return stage(comparison.filter("NOT left_digest <=> right_digest"))


def _filter_to_ranges(
    rows: DataFrame, range_no: str, ranges: DataFrame, spread_by: str
) -> DataFrame:
    """Keep rows whose ``range_no`` is in the stored ``ranges``, using a null-safe struct join key."""
    range_keys = ranges.selectExpr("struct(table_name, range_no) AS place")
    keyed_rows = rows.selectExpr(
        "*", f"struct(table_name, {range_no} AS range_no) AS place"
    )
    range_lookup = Lookup(range_keys, ["place"], is_stored=True)
    return range_lookup.join(keyed_rows, "left_semi", spread_by=spread_by).drop("place")
