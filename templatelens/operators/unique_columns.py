"""Discover all minimal unique column combinations (minimal keys) for many tables at once.

The *difference set* of two rows is the set of columns in which they differ, and a key must include
one of those columns. The minimal keys are therefore the minimal hitting sets of all difference
sets, of which a small sample is almost always enough (Birnick et al., "Hitting set enumeration with
partial information for unique column combination discovery", 2020). The search alternates between
two steps. Spark validates every table's open candidates against all of its rows and samples a few
violating row pairs per candidate. Their difference sets are then used to extend the failed
candidates, which prunes most of the lattice that a level-wise search would have to validate.

Validation shuffles only hashes, but the result is exact. Distinct hashes imply distinct values, and
a hash collision never rejects a candidate: it stays open and is retried with another seed.

A warehouse has many small tables whose candidates would be larger than their data. These tables are
instead distributed across tasks in a single shuffle, and each is searched the same way in memory.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import compress, count, islice
from operator import itemgetter, ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import (
    identifier,
    literal,
    literals,
    alias_expressions,
    struct,
)
from templatelens.operators.joins import Lookup
from templatelens.session import stage

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sampling more violating pairs means fewer passes over the data. Does not affect the result.
PAIRS_PER_CANDIDATE = 16
# Tables above this estimated memory size use the distributed search. Does not affect the result.
SMALL_TABLE_BYTES = 8 * 1024**2


def find_minimal_keys(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per ``table`` and minimal ``key``, with ``row_count`` and ``distinct_rows``.

    ``tables`` lists each ``table`` and the names of its ``columns``. ``rows`` has a ``table`` and
    ``cells``, the row's non-null ``(name, value)`` pairs in any order. Comparisons are null-safe,
    and identical rows are deduplicated. A key is a sorted, non-empty array of column names.
    """
    text_bytes = "octet_length(concat_ws('', cells.name, cells.value)) AS text_bytes"
    rows = stage(rows.selectExpr("table", "cells", text_bytes))
    size_aggs = alias_expressions(row_count="count(*)", text_bytes="sum(text_bytes)")
    extra_cols = alias_expressions(
        table_no="monotonically_increasing_id()",
        is_small=f"text_bytes + 64 * row_count * (size(columns) + 1) <= {SMALL_TABLE_BYTES}",
    )
    table_sizes = rows.groupBy("table").agg(*map(F.expr, size_aggs))
    tables = stage(
        table_sizes.join(tables.hint("merge"), "table").selectExpr("*", *extra_cols)
    )
    large_tables = tables.filter("NOT is_small")
    large_ids = Lookup(
        large_tables.select("table", "table_no"), ["table"], is_stored=True
    )
    small_table_keys = _find_keys_in_small_tables(
        large_ids.join(rows, "left_anti", spread_by="cells"), tables
    )
    if not large_ids.size:
        return small_table_keys
    large_table_keys = _find_keys_distributed(
        large_ids.join(rows, spread_by="cells").selectExpr(
            "table_no AS table", "cells"
        ),
        large_tables.selectExpr("table_no AS table", "columns"),
    ).withColumnRenamed("table", "table_no")
    keys_with_table = large_table_keys.join(large_ids.entries.hint("merge"), "table_no")
    return small_table_keys.unionByName(keys_with_table.drop("table_no"))


def _find_keys_in_small_tables(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Find the minimal keys of tables that fit within :data:`SMALL_TABLE_BYTES`."""

    @F.arrow_udf("struct<keys: array<array<string>>, distinct_rows: bigint>")
    def find_keys(columns: pa.Array, contents: pa.Array) -> pa.Array:
        results = [
            _find_keys_in_memory(names.values, data.values)
            for names, data in zip(columns, contents)
        ]
        fields = {"keys": pa.list_(pa.list_(pa.string())), "distinct_rows": pa.int64()}
        return pa.array(results, pa.struct(fields))

    rows_by_table = rows.groupBy("table").agg(F.collect_list("cells").alias("contents"))
    # Mark the UDF nondeterministic, or Spark runs it an extra time just to filter out empty results.
    result_col = find_keys.asNondeterministic()("columns", "contents").alias("found")
    return (
        rows_by_table.join(tables.hint("merge"), "table")
        .select("table", "row_count", result_col)
        .selectExpr(
            "table", "explode(found.keys) AS key", "row_count", "found.distinct_rows"
        )
    )


def _find_keys_distributed(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Find the minimal keys of tables of any size, using distributed validation."""
    distinct = stage(
        rows.groupBy("table", F.sort_array("cells").alias("cells"))
        .count()
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    initial_state = alias_expressions(
        proven="CAST(array() AS array<array<string>>)",
        open="transform(columns, name -> array(name))",
        # Detect required columns early: if two rows differ in only one column, every key needs it.
        probes="transform(columns, name -> array_remove(columns, name))",
    )
    searches = stage(tables.selectExpr("table", *initial_state))
    finished = searches.filter("size(open) = 0")
    for seed in count():
        searches = searches.filter("size(open) > 0")
        if searches.isEmpty():
            break
        searches = stage(
            _refine_candidates(searches, _refutations(distinct, searches, seed))
        )
        finished = finished.union(searches.filter("size(open) = 0"))
    count_aggs = alias_expressions(row_count="sum(count)", distinct_rows="count(*)")
    keys = finished.selectExpr("table", "explode(proven) AS key")
    return keys.join(distinct.groupBy("table").agg(*map(F.expr, count_aggs)), "table")


def find_table_keys(table: DataFrame) -> DataFrame:
    """Run :func:`find_minimal_keys` on a single DataFrame, comparing values as exact strings."""
    cells = (
        struct(name=literal(c), value=f"string({identifier(c)})") for c in table.columns
    )
    non_null_cells = (
        f"filter(array({', '.join(cells)}), cell -> cell.value IS NOT NULL) AS cells"
    )
    columns = table.sparkSession.sql(
        f"SELECT 0 AS table, array({literals(table.columns)}) columns"
    )
    return find_minimal_keys(
        table.selectExpr("0 AS table", non_null_cells), columns
    ).drop("table")


def extend(
    candidates: Iterable[frozenset], differences: Iterable[frozenset]
) -> set[frozenset]:
    """Extend minimal ``candidates`` to the minimal supersets that intersect all ``differences``."""
    candidates = set(candidates)
    for difference in sorted(differences, key=len):
        valid = {candidate for candidate in candidates if candidate & difference}
        extended = {
            candidate | {name}
            for candidate in candidates - valid
            for name in difference
        }
        candidates = valid | {
            new for new in extended if not any(old <= new for old in valid)
        }
    return candidates


def _find_keys_in_memory(
    columns: pa.Array, rows: pa.ListArray
) -> tuple[list[list[str]], int]:
    """Return a small table's minimal keys and distinct row count, using dictionary encoding."""
    cells = rows.flatten()
    codes = np.full((len(rows), len(columns)), -1)
    row_idx = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
    column_idx = pc.index_in(cells.field("name"), columns).to_numpy()
    codes[row_idx, column_idx] = (
        cells.field("value").dictionary_encode().indices.to_numpy()
    )
    distinct = set(map(tuple, codes.tolist()))
    candidates = {frozenset([i]) for i in range(len(columns))}
    validated = set()
    while untested := candidates - validated:
        violations = {
            c: set(islice(_iter_difference_sets(distinct, c), PAIRS_PER_CANDIDATE))
            for c in untested
        }
        validated.update(
            candidate for candidate in untested if not violations[candidate]
        )
        candidates = extend(candidates, set().union(*violations.values()))
    names = columns.to_pylist()
    return sorted(sorted(names[i] for i in key) for key in validated), len(distinct)


def _iter_difference_sets(
    rows: Iterable[tuple], candidate: frozenset
) -> Iterator[frozenset]:
    """Yield the difference sets of row pairs that match on all ``candidate`` columns."""
    get_key = itemgetter(*candidate)
    first_row_by_key = {}
    for row in rows:
        if (first_row := first_row_by_key.setdefault(get_key(row), row)) is not row:
            yield frozenset(compress(count(), map(ne, first_row, row)))


def _hash(seed: int, cells: str) -> str:
    return f"xxhash64({seed}, {cells})"


def _refutations(distinct: DataFrame, searches: DataFrame, seed: int) -> DataFrame:
    """Per table, return indices of candidates with duplicate hashes and sampled difference sets."""
    candidates = searches.selectExpr("table", "concat(open, probes) AS tests")
    key_hash = _hash(seed, "filter(cells, cell -> array_contains(names, cell.name))")
    pair_key = ["table", "test", "pair"]
    sampled_pairs = stage(
        Lookup(candidates, ["table"], is_stored=True)
        .join(distinct, spread_by="row_no")
        .selectExpr(
            "*", f"posexplode(transform(tests, names -> {key_hash})) AS (test, hash)"
        )
        .groupBy("table", "test", "hash")
        .agg(F.array(F.min("row_no"), F.max("row_no")).alias("row_nos"))
        .filter("row_nos[0] < row_nos[1]")
        .groupBy("table", "test", F.expr(f"pmod(hash, {PAIRS_PER_CANDIDATE}) AS pair"))
        .agg(F.min("row_nos").alias("row_nos"))
        .selectExpr(*pair_key, "explode(row_nos) AS row_no")
    )
    diff_columns = (
        "concat(array_except(two[0], two[1]), array_except(two[1], two[0])).name"
    )
    violation_aggs = alias_expressions(
        doubted="collect_set(test)",
        differences=f"collect_set(sort_array(array_distinct({diff_columns})))",
    )
    return (
        sampled_pairs.join(distinct.select("row_no", "cells"), "row_no")
        .groupBy(*pair_key)
        .agg(F.collect_list("cells").alias("two"))
        .groupBy("table")
        .agg(*map(F.expr, violation_aggs))
    )


def _refine_candidates(searches: DataFrame, violations: DataFrame) -> DataFrame:
    @F.arrow_udf("array<array<array<string>>>")
    def refine(states: pa.Array) -> pa.Array:
        next_states = [_next_state(**state.as_py()) for state in states]
        return pa.array(next_states, pa.list_(pa.list_(pa.list_(pa.string()))))

    state = refine(F.struct("proven", "open", "doubted", "differences")).alias("state")
    state_cols = alias_expressions(
        proven="state[0]", open="state[1]", probes="slice(state[0], 1, 0)"
    )
    with_violations = searches.join(violations, "table", "left")
    return with_violations.select("table", state).selectExpr("table", *state_cols)


def _next_state(**state: list | None) -> list[list[list[str]]]:
    """Return the keys validated so far and the candidates to validate next."""
    failed_indices = set(state["doubted"] or ())
    passed = (names for i, names in enumerate(state["open"]) if i not in failed_indices)
    validated = set(map(frozenset, [*state["proven"], *passed]))
    candidates = validated.union(map(frozenset, state["open"]))
    untested = (
        extend(candidates, map(frozenset, state["differences"] or ())) - validated
    )
    return [sorted(map(sorted, validated)), sorted(map(sorted, untested))]
