"""Algorithms over one large graph, given as an edge DataFrame of ``source`` and ``target``.

Each iteration is a join and an aggregation whose result is staged, so query plans stay small and
a lost executor costs at most one iteration. High-degree nodes are aggregated map-side before the
shuffle.
"""

from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.operators.joins import Lookup
from templatelens.session import stage


def to_bidirectional_edges(edges_df: DataFrame) -> DataFrame:
    """Expand each edge into two ``(node, neighbour)`` rows, one per direction."""
    return edges_df.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )


def to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    return (
        edges_df.filter("source <> target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the member of its neighbourhood with the lowest hash.
    The graph shrinks by a constant factor per iteration regardless of its shape, so even a long
    chain takes O(log n) iterations. ``edges_df`` is read twice.
    """
    mappings = []
    for iteration in count():
        hashed_endpoints = (
            f"struct(xxhash64({column}, {iteration}), {column} AS node)"
            for column in ("node", "neighbour")
        )
        component_expr = f"min(least({', '.join(hashed_endpoints)})).node AS component"
        mappings.append(
            stage(
                to_bidirectional_edges(edges_df)
                .groupBy("node")
                .agg(F.expr(component_expr))
            )
        )
        contracted_df = _relabel(
            _relabel(edges_df, "source", mappings[-1]), "target", mappings[-1]
        )
        edges_df = stage(to_undirected_edges(contracted_df))
        if edges_df.isEmpty():
            break
    labels_df = mappings.pop()
    while mappings:
        labels_df = _relabel(mappings.pop(), "component", labels_df)
    return labels_df.select("node", "component")


def find_nearest_origins(edges_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``origins_df``, with its nearest ``origin``.

    ``hops`` is the distance, 0 for the origins themselves; ties go to the smallest origin. This
    breadth-first search reads ``edges_df`` once per level and writes each node only once. To avoid
    skew on high-degree nodes, the join either broadcasts the frontier or salts edges by target.
    """
    visited_df = frontier_df = stage(
        origins_df.distinct().selectExpr("node", "0 AS hops", "node AS origin")
    )
    for hops in count(1):
        frontier_lookup = Lookup(
            frontier_df.selectExpr("node AS source", "origin"),
            ["source"],
            is_stored=True,
        )
        if not frontier_lookup.size:
            return visited_df
        frontier_df = stage(
            frontier_lookup.join(edges_df, spread_by="target")
            .groupBy(F.col("target").alias("node"))
            .agg(F.lit(hops).alias("hops"), F.min("origin").alias("origin"))
            .join(visited_df, "node", "left_anti")
        )
        visited_df = visited_df.unionByName(frontier_df)


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from every ``source`` to each reachable ``target``.

    A node on a cycle is reachable from itself. Each iteration extends only the longest paths found
    so far, using known paths of up to *stride* hops, and writes only new pairs. On branching graphs
    the stride is 1, giving a breadth-first search from all nodes at once. On chains, long strides
    cost no more than the iterations they replace, and the search depth doubles every iteration.
    """
    paths_df = new_paths_df = stage(
        edges_df.selectExpr("source", "target", "1 AS hops").distinct()
    )
    path_counts, depth, lookups_by_stride = {}, 1, {}
    while depth in (
        path_counts := path_counts
        | dict(new_paths_df.groupBy("hops").count().collect())
    ):
        cumulative_counts = enumerate(
            accumulate(path_counts[hops] for hops in range(1, depth + 1)), 1
        )
        stride = max(
            hops
            for hops, n_paths in cumulative_counts
            if n_paths <= hops * path_counts[1]
        )
        if stride not in lookups_by_stride:
            extensions_df = paths_df.filter(f"hops <= {stride}").withColumnRenamed(
                "source", "via"
            )
            lookups_by_stride[stride] = Lookup(extensions_df, ["via"], is_stored=True)
        frontier_df = new_paths_df.filter(f"hops = {depth}").selectExpr(
            "source", "target AS via"
        )
        new_paths_df = stage(
            lookups_by_stride[stride]
            .join(frontier_df, spread_by="source")
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(paths_df, ["source", "target"], "left_anti")
        )
        paths_df, depth = paths_df.unionByName(new_paths_df), depth + stride
    return paths_df


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    renamed_df = mapping_df.selectExpr(f"node AS {column}", "component AS _merged")
    return (
        df.join(renamed_df, column, "left")
        .withColumn(column, F.coalesce("_merged", column))
        .drop("_merged")
    )
