"""The critical path method for many independent plans of nested tasks, each held by one row.

A plan comes from a single document, so it is scheduled inside the task that reads it, in linear
time. Iterated joins would shuffle all plans once for every step of the longest.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from templatelens.operators.row_graphs import (
    depth_first_postorder,
    strongly_connected_components,
)

# Send this module along with its tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMERIC_FIELDS = ("waits_for", "duration_sec", "start_sec", "slack_sec")


class Task(NamedTuple):
    """A task at ``depth`` 1 or more, in the list ``list_no`` of its parent.

    It waits for all tasks of that list whose ``name`` is among its ``needs``; null names nothing.
    ``seconds`` is how long it takes if it has no children, or null if that is not known.
    """

    depth: int
    list_no: int
    name: str | None
    needs: Sequence[str | None]
    seconds: int | None


def schedule_column(tasks: Column) -> Column:
    """The :func:`schedule_plan` of an array of :class:`Task`, as an array of the same length."""

    @F.arrow_udf(
        f"array<struct<{': long, '.join(_NUMERIC_FIELDS)}: long, on_cycle: boolean>>"
    )
    def critical_path(plans: pa.Array) -> pa.Array:
        found = [
            compute_schedule([Task(**task) for task in plan.as_py()]) for plan in plans
        ]
        fields = dict.fromkeys(_NUMERIC_FIELDS, pa.int64()) | {"on_cycle": pa.bool_()}
        return pa.array(found, pa.list_(pa.struct(fields)))

    return critical_path(tasks)


def compute_schedule(tasks: Sequence[Task]) -> list[tuple]:
    """For tasks listed parents first: how many each waits for, its duration, start and slack, and
    whether it waits for itself.

    All lists of a parent start with it, and it lasts as long as the longest. Slack is how far a
    finish can slip without delaying the plan's. All times of a plan are null if it has a cycle, a
    task of unknown length, or an end beyond 64 bits.
    """
    parents = list(_iter_parent_indices(tasks))
    links = _links(tasks, parents)
    cyclic = {
        node
        for members in strongly_connected_components(links)
        if len(members) > 1
        for node in members
    }
    unknown = [(None, None, None)] * len(tasks)
    times = unknown if cyclic else _compute_timings(tasks, parents, links) or unknown
    return [
        (sum(len(links[name]) for name in links[n]), *times[n], n in cyclic)
        for n in range(len(tasks))
    ]


def _iter_parent_indices(tasks: Sequence[Task]) -> Iterator[int]:
    """The number of each task's parent; -1 stands for the plan."""
    line = [-1]
    for number, task in enumerate(tasks):
        line[task.depth :] = [number]
        yield line[-2]


def _links(tasks: Sequence[Task], parents: list[int]) -> list[list[int]]:
    """What each node waits for. The tasks are followed by one node for each name in each list.

    A task waits for names and a name for its bearers, so repeated names do not multiply the links.
    """
    bearers = defaultdict(list)
    for number, task in enumerate(tasks):
        if task.name is not None:
            bearers[parents[number], task.list_no, task.name].append(number)
    nodes = {name: node for node, name in enumerate(bearers, len(tasks))}
    wanted = (
        {(p, task.list_no, name) for name in task.needs}
        for task, p in zip(tasks, parents)
    )
    awaited = ([nodes[name] for name in names if name in nodes] for names in wanted)
    return [*awaited, *bearers.values()]


def _compute_timings(
    tasks: Sequence[Task], parents: list[int], links: list[list[int]]
) -> list[tuple[int, int, int]] | None:
    parents = parents + [parents[bearers[0]] for bearers in links[len(tasks) :]]
    # A child's number is greater than its parent's, so this finishes inner lists first.
    order = sorted(
        depth_first_postorder(links, range(len(links)), set()),
        key=lambda node: -parents[node],
    )
    spans = {}
    ready = {}
    length = {}
    tail = defaultdict(int)
    for node in order:
        ready[node] = max(
            (ready[other] + length[other] for other in links[node]), default=0
        )
        length[node] = spans.get(node, tasks[node].seconds if node < len(tasks) else 0)
        if length[node] is None or ready[node] + length[node] >= 2**63:
            return None
        spans[parents[node]] = max(
            spans.get(parents[node], 0), ready[node] + length[node]
        )
    for node in reversed(order):
        for other in links[node]:
            tail[other] = max(tail[other], length[node] + tail[node])
    start, slack = {-1: 0}, {-1: 0}
    for node, parent in enumerate(parents[: len(tasks)]):
        start[node] = start[parent] + ready[node]
        slack[node] = (
            slack[parent] + spans[parent] - ready[node] - length[node] - tail[node]
        )
    return [(length[node], start[node], slack[node]) for node in range(len(tasks))]
