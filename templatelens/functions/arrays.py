"""Array operations within a single row.

Each template is stored in one row, so traversing and deduplicating its contents
requires no shuffle.
"""

from collections.abc import Callable
from itertools import pairwise

from templatelens.functions.sql import let, struct

# Covers the 1,000 nesting levels that Spark's JSON parser accepts.
_MAX_LEVELS = 1024
# ``aggregate`` cannot exit early, and Spark copies the accumulator even on a no-op step.
# ``collect_descendants`` therefore processes levels in batches bounded by these depths, and skips
# the remaining batches once the tree is fully traversed.
_DEPTH_CHECKPOINTS = (6, 12, 32, 128)


def flat_map(items: str, var_name: str, body: str) -> str:
    """Evaluate ``body`` with each item bound to ``var_name`` and flatten the resulting arrays."""
    return f"flatten(transform({items}, {var_name} -> {body}))"


def deduplicate_consecutive(items: str, key: Callable[[str], str]) -> str:
    """Remove consecutive items with the same key, keeping the first."""
    is_duplicate = f"_at > 0 AND {key('_item')} <=> {key('_runs[_at - 1]')}"
    return let("_runs", items, f"filter(_runs, (_item, _at) -> NOT ({is_duplicate}))")


def distinct_by(items: str, key: Callable[[str], str]) -> str:
    """Deduplicate by key, keeping the first occurrence; the result is sorted by key."""
    keyed_item = struct(key=key("_item"), position="_at", item="_item")
    sorted_items = f"sort_array(transform({items}, (_item, _at) -> {keyed_item}))"
    return deduplicate_consecutive(sorted_items, lambda entry: f"{entry}.key") + ".item"


def collect_descendants(
    root: str, var_name: str, children: str, max_levels: int = _MAX_LEVELS
) -> str:
    """Collect all descendants of ``root`` in breadth-first order.

    ``children`` evaluates to the array of children of the item bound to ``var_name``, with elements
    of the same type as ``root``. The root is excluded from the result. A tree deeper than
    ``max_levels``, including the root level, fails the job instead of being truncated. The default
    limit exceeds the depth of any document that Spark can parse.
    """
    frontier = "element_at(_levels, -1)"
    step = f"array_append(_levels, {flat_map(frontier, var_name, children)})"

    def aggregate_levels(steps: str, initial: str, body: str) -> str:
        guarded_body = f"IF(size({frontier}) = 0, _levels, {body})"
        return f"aggregate({steps}, {initial}, (_levels, _steps) -> {guarded_body})"

    bounds = [
        0,
        *(depth for depth in _DEPTH_CHECKPOINTS if depth < max_levels),
        max_levels,
    ]
    batch_sizes = (
        f"array({', '.join(str(end - start) for start, end in pairwise(bounds))})"
    )
    batch = aggregate_levels("sequence(1, _steps)", "_levels", step)
    levels = aggregate_levels(batch_sizes, f"array(array({root}))", batch)
    descendants = "flatten(filter(_levels, (_level, _depth) -> _depth > 0))"
    depth_error = f"raise_error('a tree has {max_levels} levels or more')"
    return let(
        "_levels", levels, f"IF(size({frontier}) > 0, {depth_error}, {descendants})"
    )


def index(entries: str) -> str:
    """Build a hash index for :func:`lookup` from ``(key, value)`` entries with unique string keys.

    Spark map lookups are linear scans, so large maps are split into hash buckets.
    """
    bucket_ids = (
        f"transform(_entries, _entry -> {_hash_bucket('_entry.key', '_count')})"
    )
    bucket_map = (
        "map_from_entries(filter(_entries, (_entry, _at) -> _buckets[_at] = _bucket))"
    )
    maps = let(
        "_buckets",
        bucket_ids,
        f"transform(sequence(0, _count - 1), _bucket -> {bucket_map})",
    )
    return let(
        "_entries", entries, let("_count", "1 + int(sqrt(size(_entries)) / 2)", maps)
    )


def lookup(index_name: str, key: str) -> str:
    """Return the value for ``key`` in the :func:`index` named ``index_name``, or null if absent."""
    return let(
        "_key",
        key,
        f"{index_name}[{_hash_bucket('_key', f'size({index_name})')}][_key]",
    )


def _hash_bucket(key: str, num_buckets: str) -> str:
    return f"pmod(hash({key}), {num_buckets})"
