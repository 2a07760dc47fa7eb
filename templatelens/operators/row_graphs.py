"""Traversal of many independent graphs, each held by one row.

The resources of a template refer only to each other, so their graph is no larger than the one
document it came from. Walking it inside its task takes a single pass however long its paths are,
where iterated joins would shuffle all templates once per hop.

A row has a ``graph_id`` and ``nodes``, an array of ``(key, links, label)``. ``links`` are the keys
of other nodes; those that match none are ignored. ``label`` is any value, and is passed through.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Send this module along with its tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 100_000


def find_reachable_nodes(graphs: DataFrame) -> DataFrame:
    """Run the breadth-first ``searches`` of each row, an array of ``(starts, label)``.

    Gives ``(graph_id, search, node, hops)``: the labels of a search and of a node that it
    reaches, and the least number of links from any of its starting keys, 0 for those themselves.
    """
    schema = (
        StructType([graphs.schema["graph_id"]])
        .add("search", _label_type(graphs, "searches"))
        .add("node", _label_type(graphs, "nodes"))
        .add("hops", "integer")
    )
    return graphs.select("graph_id", "nodes", "searches").mapInArrow(
        _find_reachable_in_batches, schema
    )


def assign_layers(graphs: DataFrame) -> DataFrame:
    """Place each node one layer above the highest node it links to, starting from 0.

    Gives ``(graph_id, node, link_count, layer)``. ``layer`` is null for nodes that lie on a cycle
    or lead to one.
    """
    schema = (
        StructType([graphs.schema["graph_id"]])
        .add("node", _label_type(graphs, "nodes"))
        .add("link_count", "long")
        .add("layer", "integer")
    )
    return graphs.select("graph_id", "nodes").mapInArrow(
        _assign_layers_in_batches, schema
    )


def components_and_reachability(links: Column, starts: Column) -> Column:
    """For each node of a graph, its strongly connected ``component`` and whether it ``is_reached``.

    Here nodes are numbers: ``links`` lists those that each leads to, ``starts`` those to go from.
    """

    @F.arrow_udf("array<struct<component: int, is_reached: boolean>>")
    def graph_structure(all_links: pa.Array, all_starts: pa.Array) -> pa.Array:
        found = []
        for targets, roots in zip(all_links.to_pylist(), all_starts.to_pylist()):
            leaders = {
                node: group[0]
                for group in strongly_connected_components(targets)
                for node in group
            }
            reached = set(depth_first_postorder(targets, roots, set()))
            found.append(
                [(leaders[node], node in reached) for node in range(len(targets))]
            )
        return pa.array(
            found, pa.list_(pa.struct({"component": "int32", "is_reached": "bool"}))
        )

    return graph_structure(links, starts)


def depth_first_postorder(
    links: list[list[int]], roots: Iterable[int], seen: set[int]
) -> list[int]:
    """The nodes not yet ``seen`` that ``roots`` lead to, as a depth-first search leaves them."""
    order, path = [], [(None, iter(roots))]
    while path:
        node = next((node for node in path[-1][1] if node not in seen), None)
        if node is None:
            order.append(path.pop()[0])
        else:
            seen.add(node)
            path.append((node, iter(links[node])))
    return order[:-1]


def strongly_connected_components(links: list[list[int]]) -> list[list[int]]:
    """The groups of nodes that all lead to each other, by Kosaraju's two searches."""
    backwards = [[] for _ in links]
    for node, targets in enumerate(links):
        for target in targets:
            backwards[target].append(node)
    order = depth_first_postorder(links, range(len(links)), set())
    seen = set()
    return [
        depth_first_postorder(backwards, [node], seen)
        for node in reversed(order)
        if node not in seen
    ]


def _label_type(graphs: DataFrame, column: str) -> DataType:
    return graphs.schema[column].dataType.elementType["label"].dataType


def _find_reachable_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["nodes"].flatten()
        searches = batch["searches"].flatten()
        numbers, links = _number_nodes(batch)
        found = (
            (row, search, node, hops)
            for search, (row, starts) in enumerate(
                _flatten_with_row_index(batch["searches"], "starts")
            )
            for node, hops in _distances(
                links, _resolve_node_numbers(numbers, row, starts)
            ).items()
        )
        while chunk := list(islice(found, _ROWS_PER_BATCH)):
            rows, origins, reached, hops = (
                pa.array(part, pa.int32()) for part in zip(*chunk)
            )
            yield pa.record_batch(
                {
                    "graph_id": batch["graph_id"].take(rows),
                    "search": searches.field("label").take(origins),
                    "node": nodes.field("label").take(reached),
                    "hops": hops,
                }
            )


def _assign_layers_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, links = _number_nodes(batch)
        yield pa.record_batch(
            {
                "graph_id": batch["graph_id"].take(
                    batch["nodes"].value_parent_indices()
                ),
                "node": batch["nodes"].flatten().field("label"),
                "link_count": pa.array(map(len, links), pa.int64()),
                "layer": pa.array(_compute_layers(links), pa.int32()),
            }
        )


def _flatten_with_row_index(lists: pa.ListArray, field: str) -> Iterator[tuple]:
    return zip(
        lists.value_parent_indices().to_pylist(),
        lists.flatten().field(field).to_pylist(),
    )


def _number_nodes(batch: pa.RecordBatch) -> tuple[dict, list[set[int]]]:
    """Number the nodes of all graphs in a batch, and give each node's links as numbers."""
    numbers = {
        node: number
        for number, node in enumerate(_flatten_with_row_index(batch["nodes"], "key"))
    }
    return numbers, [
        _resolve_node_numbers(numbers, row, keys)
        for row, keys in _flatten_with_row_index(batch["nodes"], "links")
    ]


def _resolve_node_numbers(numbers: dict, row: int, keys: list[str]) -> set[int]:
    return {numbers[row, key] for key in keys if (row, key) in numbers}


def _distances(links: list[set[int]], starts: set[int]) -> dict[int, int]:
    hops = dict.fromkeys(starts, 0)
    queue = list(starts)
    for node in queue:
        for target in links[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def _compute_layers(links: list[set[int]]) -> list[int | None]:
    waiting = [len(targets) for targets in links]
    dependents = [[] for _ in links]
    for node, targets in enumerate(links):
        for target in targets:
            dependents[target].append(node)
    layer = [None if targets else 0 for targets in links]
    queue = [node for node, targets in enumerate(links) if not targets]
    for node in queue:
        for dependent in dependents[node]:
            waiting[dependent] -= 1
            if not waiting[dependent]:
                layer[dependent] = layer[node] + 1
                queue.append(dependent)
    return layer
