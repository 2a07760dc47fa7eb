"""Reference implementations of critical path scheduling, tree edit distance and column lineage."""

import re
from copy import deepcopy
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise, product

from tests.models.factories import (
    current,
    compute_hop_distances,
    group_templates_by_factory,
)
from tests.models.values import (
    get_path,
    elements,
    fold,
    get_json_fragment,
    group_by,
    integer,
    get_members,
    names_equal,
    scalar,
)

_LIST_KEYS = (
    "activities",
    "ifTrueActivities",
    "ifFalseActivities",
    "defaultActivities",
)


def iter_child_lists(activity):
    for key, value in get_members(activity, "typeProperties"):
        if key in _LIST_KEYS:
            yield key, elements(value, "")
        if key == "cases":
            yield from (
                ("activities", elements(c, "activities")) for c in elements(value, "")
            )


@dataclass(eq=False)
class _Step:
    json: object
    parent: "_Step | None"
    needs: list = field(default_factory=list)
    children: list = field(default_factory=list)


def _build_steps(activities, parent):
    siblings = [_Step(activity, parent) for activity in activities]
    for step in siblings:
        upstream_names = {
            fold(scalar(entry, "activity"))
            for entry in elements(step.json, "dependsOn")
        }
        step.needs = [
            s
            for s in siblings
            if fold(scalar(s.json, "name")) in upstream_names - {None, ""}
        ]
        if parent:
            parent.children.append(step)
        yield step
        for _, child_list in iter_child_lists(step.json):
            yield from _build_steps(child_list, step)


def _compute_max_duration(policy):
    timeout = re.fullmatch(
        r"(?:(\d+)\.)?(\d\d):(\d\d):(\d\d)", scalar(policy, "timeout") or ""
    )
    d, h, m, s = map(int, timeout.groups("0")) if timeout else [0] * 4
    seconds = ((d * 24 + h) * 60 + m) * 60 + s if h < 24 and max(m, s) < 60 else 0
    retries, retry_interval = (
        max(integer(policy, k) or 0, 0) for k in ("retry", "retryIntervalInSeconds")
    )
    return seconds * (retries + 1) + retries * retry_interval


def _simulate_run(steps, delayed_step=None, delay=0):
    @cache
    def get_start(step):
        return max(
            map(get_finish, step.needs),
            default=get_start(step.parent) if step.parent else 0,
        )

    @cache
    def get_finish(step):
        leaf_finish = get_start(step) + _compute_max_duration(
            get_path(step.json, "policy")
        )
        return max(map(get_finish, step.children), default=leaf_finish) + delay * (
            step is delayed_step
        )

    return get_start, get_finish, max(map(get_finish, steps), default=0)


def activity_critical_path(templates):
    """Yield activity timings, with slack measured as how much of a long delay the workflow absorbs."""
    for template in current(templates):
        for workflow in template.of_kind("pipelines"):
            steps = list(
                _build_steps(elements(workflow.properties, "activities"), None)
            )
            cycle_flags = [
                step in compute_hop_distances(step.needs, lambda s: s.needs)
                for step in steps
            ]
            get_start, get_finish, makespan = _simulate_run(
                [] if any(cycle_flags) else steps
            )
            for position, (step, on_cycle) in enumerate(zip(steps, cycle_flags), 1):
                timings = [None] * 3
                if not any(cycle_flags):
                    slack = 2 * makespan - _simulate_run(steps, step, makespan)[2]
                    timings = [
                        get_finish(step) - get_start(step),
                        get_start(step),
                        slack,
                    ]
                activity_key = (
                    template.factory,
                    workflow.name,
                    position,
                    scalar(step.json, "name") or "",
                )
                yield *activity_key, len(step.needs), *timings, on_cycle


def _build_forest(key, activities):
    def build_tree(activity):
        node = deepcopy(activity)
        for _, child_list in iter_child_lists(node):
            child_list.clear()
        children = sum(
            (_build_forest(*branch) for branch in iter_child_lists(activity)), ()
        )
        return hash((key, get_json_fragment(node))), children

    return tuple(map(build_tree, activities))


def size(forest):
    return sum(1 + size(children) for _, children in forest)


@cache
def edit_distance(left, right):
    """Return the edit distance and insertion count between two forests of ``(label, children)``."""
    if not left or not right:
        return size(left) + size(right), size(right)
    if left == right:
        return 0, 0
    (left_label, left_children), (right_label, right_children) = left[-1], right[-1]
    relabel_cost = (left_label != right_label, 0)
    candidates = (
        [edit_distance(left[:-1] + left_children, right), (1, 0)],
        [edit_distance(left, right[:-1] + right_children), (1, 1)],
        [
            edit_distance(left[:-1], right[:-1]),
            edit_distance(left_children, right_children),
            relabel_cost,
        ],
    )
    return min(tuple(map(sum, zip(*candidate))) for candidate in candidates)


def activity_tree_edits(templates):
    def build_forests(template):
        return {
            fold(workflow.name): _build_forest(
                "activities", elements(workflow.properties, "activities")
            )
            for workflow in template.of_kind("pipelines")
        }

    for old, new in (
        pair
        for history in group_templates_by_factory(templates)
        for pair in pairwise(history)
    ):
        before = build_forests(old)
        after = build_forests(new)
        for name in before.keys() | after.keys():
            left = before.get(name, ())
            right = after.get(name, ())
            edits, inserted = edit_distance(left, right)
            deleted = inserted + size(left) - size(right)
            counts = (
                size(left),
                size(right),
                edits,
                inserted,
                deleted,
                edits - inserted - deleted,
            )
            if edits:
                yield new.factory, old.id, new.id, name, *counts


def column_lineage(templates, catalogs):
    columns_by_table = {
        (side, table): {fold(row["column_name"]) for row in rows}
        for side, catalog_rows in catalogs.items()
        for table, rows in group_by(
            catalog_rows, lambda row: fold(row["table_name"])
        ).items()
    }

    def resolve_tables(template, references):
        for reference in references:
            if dataset := template.find("datasets", scalar(reference, "referenceName")):
                service_name = scalar(
                    dataset.properties, "linkedServiceName.referenceName"
                )
                service = template.find("linkedServices", service_name)
                if service and (table := scalar(dataset.settings, "table")) is not None:
                    is_snowflake = fold(
                        scalar(service.properties, "type") or ""
                    ).startswith("snowflake")
                    yield "right" if is_snowflake else "left", fold(table)

    edges = set()
    for template in current(templates):
        for activity in (a for w in template.of_kind("pipelines") for a in w.nested):
            mappings = elements(activity, "typeProperties.translator.mappings")
            mapped_columns = [
                [fold(scalar(m, f"{key}.name")) for key in ("source", "sink")]
                for m in mappings
            ]
            endpoints = (
                resolve_tables(template, elements(activity, key))
                for key in ("inputs", "outputs")
            )
            for source, target in (
                product(*endpoints)
                if names_equal(scalar(activity, "type"), "Copy")
                else ()
            ):
                common_columns = columns_by_table.get(
                    source, set()
                ) & columns_by_table.get(target, set())
                pairs = [pair for pair in mapped_columns if None not in pair] or zip(
                    common_columns, common_columns
                )
                edges |= {((*source, a), (*target, b)) for a, b in pairs}
    edges = {(source, target) for source, target in edges if source != target}
    edges_by_source = group_by(edges, lambda edge: edge[0])
    target_columns = {target for _, target in edges}

    def get_targets(column):
        return [target for _, target in edges_by_source.get(column, ())]

    for source in edges_by_source:
        for target, hops in compute_hop_distances(
            get_targets(source), get_targets
        ).items():
            yield *target, *source, hops + 1, source not in target_columns
