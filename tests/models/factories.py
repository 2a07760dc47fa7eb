"""Reference models of the multi-template jobs. Each takes all templates and yields result rows."""

from collections import Counter
from datetime import datetime
from itertools import groupby, pairwise, product

from tests.models import shredding
from tests.models.template import iter_child_activities
from tests.models.values import (
    Number,
    get_path,
    elements,
    coalesce,
    deduplicate,
    fold,
    get_json_fragment,
    group_by,
    get_members,
    join_names,
    parse,
    resolve_scalar,
    names_equal,
    scalar,
)


def sound(templates):
    return sorted((t for t in templates if t.is_sound), key=lambda t: t.id)


def group_templates_by_factory(templates):
    return group_by(sound(templates), lambda t: t.factory).values()


def current(templates):
    return [history[-1] for history in group_templates_by_factory(templates)]


def compute_hop_distances(starts, get_neighbours):
    hops, frontier, depth = {}, set(starts), 0
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier = {
            target for node in frontier for target in get_neighbours(node)
        } - hops.keys()
        depth += 1
    return hops


def import_templates(templates):
    for t in templates:
        status = "imported" if t.is_sound else "failed" if t.is_valid else "rejected"
        resource_lists = [
            t.resources,
            *map(t.of_kind, ("pipelines", "datasets", "triggers")),
        ]
        counts = [
            len(resources) if t.is_sound else None for resources in resource_lists
        ]
        yield t.id, t.factory, t.description, status, (
            len(t.text) if t.is_valid else None
        ), *counts


def template_fingerprints(templates):
    valid_templates = [t for t in templates if t.is_valid]
    for t in valid_templates:
        first_id = min(
            o.id for o in valid_templates if (o.factory, o.text) == (t.factory, t.text)
        )
        yield t.id, t.factory, len(t.text), len(t.text.encode()), first_id


def latest_documents(templates):
    for history in group_by(
        (t for t in templates if t.is_valid), lambda t: t.factory
    ).values():
        t = max(history, key=lambda t: t.id)
        yield t.factory, t.id, t.description, t.exported_at, t.text


def refresh_current_resources(templates):
    for t in current(templates):
        for r in t.resources:
            details = (scalar(r.json, "apiVersion"), scalar(r.properties, "type"))
            yield t.factory, r.kind, r.name, t.id, r.position, *details


def stream_template_import(templates):
    for t in sound(templates):
        for r in t.resources:
            details = (scalar(r.properties, "type"), len(r.dependencies))
            yield t.id, r.position, t.factory, t.exported_at, r.kind, r.name, *details


def stream_latest_templates(templates):
    for factory, history in group_by(templates, lambda t: t.factory).items():
        valid_rows = [(t.id, t.exported_at, len(t.text)) for t in history if t.is_valid]
        latest_imported_id = max((t.id for t in sound(history)), default=None)
        latest = max(valid_rows, default=[None] * 3)
        yield factory, len(history), len(history) - len(
            valid_rows
        ), *latest, latest_imported_id


def resource_properties(templates):
    type_codes = {type(None): 0, str: 1, Number: 2, bool: 3, list: 4, dict: 5}
    for t in sound(templates):
        for r in t.resources:
            for ordinal, (key, value) in enumerate(get_members(r.properties, ""), 1):
                details = (
                    type_codes[type(value)],
                    scalar(value),
                    get_json_fragment(value),
                )
                yield t.id, r.kind, r.name, ordinal, key, *details


def duplicate_template_keys(templates):
    for t in templates:
        keys = Counter(("resource", *r.key) for r in t.resources)
        for w in t.of_kind("pipelines"):
            keys.update(
                ("activity", fold(w.name), fold(scalar(a, "name") or ""))
                for a in w.nested
            )
        yield from ((t.id, *key, count) for key, count in keys.items() if count > 1)


def missing_template_names(templates):
    for t in templates:
        activities = [a for w in t.of_kind("pipelines") for a in w.nested]
        checks = (
            ([r.json for r in t.resources], "name"),
            (activities, "name"),
            (activities, "type"),
            (
                [r.properties for r in t.of_kind("datasets")],
                "linkedServiceName.referenceName",
            ),
        )
        null_counts = [
            sum(scalar(item, path) is None for item in items) for items, path in checks
        ]
        if any(null_counts):
            yield t.id, t.factory, *null_counts


def pivot_copy_activities(templates):
    rows = [
        (t.id, *row) for t in sound(templates) for row in shredding.copy_attributes(t)
    ]
    activity_count = len({row[:3] for row in rows})
    columns = sorted(group_by(rows, lambda row: fold(row[3])).items())
    for position, (name, column_rows) in enumerate(columns, 1):
        cells = group_by(
            (row for row in column_rows if row[4] is not None), lambda row: row[:3]
        )
        values = [max(row[4] for row in cell) for cell in cells.values()]
        yield name, position, len(values), len(set(values)), activity_count


def snapshot_column_pairing(templates):
    for history in group_templates_by_factory(templates):
        for pair in pairwise(history):
            left, right = (
                Counter(fold(r[2]) for r in shredding.copy_attributes(t)) for t in pair
            )
            for name in left | right:
                present = (name in left, name in right)
                presence = (
                    "both"
                    if all(present)
                    else "left_only" if present[0] else "right_only"
                )
                ids = (pair[0].factory, pair[0].id, pair[1].id)
                yield *ids, name, presence, left[name], right[name]


def as_text(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "milliseconds")
    return scalar(value)


def differences(left, right, schemas):
    """Yield column-level diffs. ``schemas`` maps each table to (column names, key column count)."""
    for table, (columns, key_length) in schemas.items():
        model = getattr(shredding, table)
        old, new = (
            [list(map(as_text, row)) for row in model(t)] for t in (left, right)
        )
        null_row = [None] * len(columns)
        for before, after in _full_outer_join(
            old, new, lambda row: tuple(row[:key_length])
        ):
            diff_type = (
                "L_MISS" if not before else "R_MISS" if not after else "COL_DIFF"
            )
            key = "|".join(fold(part) or "" for part in (before or after)[:key_length])
            row_prefix = (right.factory, left.id, right.id, table, key, diff_type)
            cells = list(zip(columns, before or null_row, after or null_row))[
                key_length:
            ]
            yield from (
                (*row_prefix, *cell) for cell in cells if fold(cell[1]) != fold(cell[2])
            )


def _full_outer_join(old, new, key):
    old_by_key = group_by(old, key)
    new_by_key = group_by(new, key)
    shared = old_by_key.keys() & new_by_key.keys()
    for exact_key in shared:
        yield from product(old_by_key[exact_key], new_by_key[exact_key])
    old_by_key, new_by_key = (
        group_by(
            (row for row in rows if key(row) not in shared),
            lambda r: tuple(map(fold, key(r))),
        )
        for rows in (old, new)
    )
    for folded_key in old_by_key | new_by_key:
        yield from product(
            old_by_key.get(folded_key, [None]), new_by_key.get(folded_key, [None])
        )


def compare_snapshots(templates, schemas):
    for history in group_templates_by_factory(templates):
        for left, right in pairwise(history):
            yield from differences(left, right, schemas)


def summarize_snapshot_changes(templates, schemas):
    for key, rows in group_by(
        compare_snapshots(templates, schemas), lambda row: row[:4]
    ).items():
        counts = Counter(row[5] for row in rows)
        changed_columns = join_names({row[6] for row in rows if row[5] == "COL_DIFF"})
        yield *key, counts["L_MISS"], counts["R_MISS"], counts[
            "COL_DIFF"
        ], changed_columns


def resource_history(templates):
    for history in group_templates_by_factory(templates):
        texts = {
            t.id: {r.key: get_json_fragment(r.json) for r in t.resources}
            for t in history
        }
        for key in {key for snapshot in texts.values() for key in snapshot}:
            runs = [
                (text, list(ids))
                for text, ids in groupby(texts, lambda i: texts[i].get(key))
            ]
            versions = [
                pair for pair in pairwise([*runs, None]) if pair[0][0] is not None
            ]
            for version, ((_, ids), next_run) in enumerate(versions, 1):
                end_id, reason = None, None
                if next_run:
                    end_id = next_run[1][0]
                    reason = "removed" if next_run[0] is None else "changed"
                yield history[0].factory, *key, version, ids[0], end_id, len(
                    ids
                ), reason


def dangling_references(templates):
    for history in group_templates_by_factory(templates):
        latest = history[-1]
        for r in latest.resources:
            for dependency in r.dependencies:
                if not latest.find(*dependency):
                    last_seen_id = max(
                        (t.id for t in history if t.find(*dependency)), default=None
                    )
                    yield latest.factory, *r.key, *map(fold, dependency), last_seen_id


def effective_parameters(templates, parameter_files):
    def get_values(document, key):
        params = deduplicate(
            get_members(document, "parameters"), lambda member: fold(member[0])
        )
        return {
            fold(name): coalesce(scalar(p, key), get_json_fragment(p, key))
            for name, p in params
        }

    valid_files = [file for file in parameter_files if parse(file["body"]) is not None]
    stages = group_by(
        valid_files, lambda file: (file["factory_id"], fold(file["stage_name"]))
    )
    for t, ((factory, stage), files) in product(current(templates), stages.items()):
        if t.factory != factory:
            continue
        file = max(files, key=lambda file: file["file_id"])
        declared = get_values(t.json, "defaultValue")
        overrides = get_values(parse(file["body"]), "value")
        for name in declared | overrides:
            origin = "undeclared" if name not in declared else "unset"
            for source, values in (("default", declared), ("file", overrides)):
                if name in declared and values.get(name) is not None:
                    origin = source
            value = coalesce(overrides.get(name), declared.get(name))
            yield factory, stage, name, t.id, file["file_id"], origin, value


def _is_snowflake_service(service):
    return bool(service) and fold(scalar(service.properties, "type") or "").startswith(
        "snowflake"
    )


def new_warehouse_services(templates):
    for t in current(templates):
        refs = [
            t.find("linkedServices", shredding.get_linked_service_name(d))
            for d in t.of_kind("datasets")
        ]
        for s in filter(_is_snowflake_service, t.of_kind("linkedServices")):
            details = (
                scalar(s.properties, path)
                for path in ("type", "connectVia.referenceName")
            )
            yield t.factory, s.name, *details, get_json_fragment(
                s.settings
            ), refs.count(s)


def _triggers_by_workflow(template):
    """Map each workflow to its triggers' (name, type, state, frequency, start time, time zone)."""
    rows = [row for row in shredding.trigger_details(template) if fold(row[2])]
    return {
        workflow: [tuple(row[i] for i in (0, 5, 6, 8, 10, 11)) for row in trigger_rows]
        for workflow, trigger_rows in group_by(rows, lambda row: fold(row[2])).items()
    }


def _get_dataset_table(dataset):
    return [
        dataset and resolve_scalar(dataset.settings, key) for key in ("schema", "table")
    ]


def dataflow_lineage(templates):
    for t in current(templates):
        triggers = _triggers_by_workflow(t)
        calls = [
            (w.name, a.name)
            for w in t.of_kind("pipelines")
            for a in w.tree
            if names_equal(a.type, "ExecuteDataFlow") and fold(a.name)
        ]
        for flow, steps in group_by(
            shredding.dataflow_steps(t), lambda row: row[0]
        ).items():
            snowflake_flag = (
                "Yes"
                if any(
                    _is_snowflake_service(t.find("linkedServices", s[6])) for s in steps
                )
                else "No"
            )
            workflows = [
                workflow for workflow, activity in calls if names_equal(activity, flow)
            ]
            for step, workflow in product(steps, workflows or [None]):
                target = (
                    *step[:5],
                    step[6],
                    step[8],
                    *_get_dataset_table(t.find("datasets", step[4])),
                )
                for trigger in triggers.get(fold(workflow), [[None] * 6]):
                    yield t.factory, snowflake_flag, workflow, *target, *trigger


def copy_lineage(templates):
    def get_endpoint(template, ref):
        name = scalar(ref, "referenceName")
        dataset = template.find("datasets", name)
        service = dataset and shredding.get_linked_service_name(dataset)
        return (
            name,
            get_json_fragment(ref, "parameters"),
            service,
            *_get_dataset_table(dataset),
        )

    for t in current(templates):
        triggers = _triggers_by_workflow(t)
        for w in t.of_kind("pipelines"):
            for _, a in w.top_level("Copy"):
                refs = (elements(a, key) or [None] for key in ("inputs", "outputs"))
                paths = ("source.sqlReaderQuery", "source.query", "sink.preCopyScript")
                reader_query, query, script = (
                    resolve_scalar(a, f"typeProperties.{path}") for path in paths
                )
                for source, sink, trigger in product(
                    *refs, triggers.get(fold(w.name), [[None] * 6])
                ):
                    snowflake_flag = (
                        "Yes"
                        if _is_snowflake_service(
                            t.find("linkedServices", get_endpoint(t, sink)[2])
                        )
                        else "No"
                    )
                    row_prefix = (
                        t.factory,
                        snowflake_flag,
                        w.name,
                        scalar(a, "name") or "",
                        *trigger[:4],
                    )
                    yield *row_prefix, *get_endpoint(t, source), *get_endpoint(
                        t, sink
                    ), coalesce(reader_query, query), script


def copy_file_lineage(templates):
    def iter_copy_activities(activities, level):
        for a in activities:
            if names_equal(scalar(a, "type"), "Copy"):
                yield a, level
            yield from iter_copy_activities(iter_child_activities(a), level + 1)

    directions = {(1, 1): "file_to_file", (1, 0): "from_file", (0, 1): "to_file"}
    for t in current(templates):
        locations = {r[0]: (r[2], r[10], r[9], *r[11:]) for r in shredding.datasets(t)}
        for w in t.of_kind("pipelines"):
            for a, level in iter_copy_activities(
                elements(w.properties, "activities"), 1
            ):
                for pair in product(
                    *(elements(a, key) or [None] for key in ("inputs", "outputs"))
                ):
                    file_flags, endpoints = (), ()
                    for name in (scalar(ref, "referenceName") for ref in pair):
                        dataset = t.find("datasets", name)
                        file_flags += (
                            isinstance(
                                dataset and get_path(dataset.settings, "location"), dict
                            ),
                        )
                        endpoints += (
                            name,
                            *(locations[dataset.name] if dataset else [None] * 6),
                        )
                    if any(file_flags):
                        row_prefix = (t.factory, w.name, scalar(a, "name") or "", level)
                        yield *row_prefix, directions[file_flags], *endpoints


def check_dataset_targets(templates, catalogs):
    for t in current(templates):
        for dataset in t.of_kind("datasets"):
            schema, table = (
                scalar(dataset.settings, key) for key in ("schema", "table")
            )
            service_name = scalar(dataset.properties, "linkedServiceName.referenceName")
            service = t.find("linkedServices", service_name)
            side = service and ("right" if _is_snowflake_service(service) else "left")
            schemas_by_side = {
                k: [s for s, n in tables if names_equal(n, table)]
                for k, tables in catalogs.items()
            }
            match_count = side and sum(
                schema is None or names_equal(s, schema) for s in schemas_by_side[side]
            )
            statuses = {
                "no_connection": not side,
                "not_found": not match_count,
                "on_new": side == "right",
                "can_move": schemas_by_side["right"],
            }
            status = next(
                (key for key, applies in statuses.items() if applies), "not_migrated"
            )
            if table is not None:
                counts = (match_count, len(schemas_by_side["right"]))
                yield t.factory, dataset.name, service_name, side, schema, table, *counts, status


def table_lineage_edges(templates):
    def resolve_tables(template, refs, path):
        datasets = (template.find("datasets", scalar(ref, path)) for ref in refs)
        return {
            fold(scalar(dataset.settings, "table")) for dataset in datasets if dataset
        } - {None}

    edges = []
    for t in current(templates):
        activities = [a for w in t.of_kind("pipelines") for a in w.nested]
        copy_activities = [
            a for a in activities if names_equal(scalar(a, "type"), "Copy")
        ]
        flows = [flow.settings for flow in t.of_kind("dataflows")]
        for is_copy, operations, endpoint_keys, path in (
            (True, copy_activities, ("inputs", "outputs"), "referenceName"),
            (False, flows, ("sources", "sinks"), "dataset.referenceName"),
        ):
            for op in operations:
                pairs = product(
                    *(
                        resolve_tables(t, elements(op, key), path)
                        for key in endpoint_keys
                    )
                )
                edges += [
                    (pair, is_copy, t.factory) for pair in pairs if pair[0] != pair[1]
                ]
    for pair, group in group_by(edges, lambda edge: edge[0]).items():
        copy_count = sum(edge[1] for edge in group)
        yield *pair, copy_count, len(group) - copy_count, len(
            {edge[2] for edge in group}
        )


def migration_groups(templates):
    adjacency = {}
    for source, target, *_ in table_lineage_edges(templates):
        adjacency.setdefault(source, set()).add(target)
        adjacency.setdefault(target, set()).add(source)
    for table, neighbours in adjacency.items():
        component = compute_hop_distances([table], adjacency.get)
        yield table, min(component), len(component), len(neighbours)


def mismatch_downstream(templates, mismatch_days):
    out_edges = group_by(table_lineage_edges(templates), lambda edge: edge[0])
    downstream_rows = [
        (table, hops, source)
        for source in mismatch_days
        for table, hops in compute_hop_distances(
            [source], lambda t: [e[1] for e in out_edges.get(t, [])]
        ).items()
    ]
    return [
        min(rows) for rows in group_by(downstream_rows, lambda row: row[0]).values()
    ]


def mismatch_loaders(templates, mismatch_days):
    loads = group_by(
        (r for r in copy_lineage(templates) if r[1] == "Yes"), lambda r: fold(r[17])
    )
    for table, days in mismatch_days.items():
        loaders = group_by(loads.get(table, []), lambda row: (row[0], row[2], row[3]))
        for loader, rows in (loaders or {(None, None, None): []}).items():
            yield table, *loader, days, join_names(
                {r[4] for r in rows if names_equal(r[6], "Started")}
            )


def dependency_closure(templates):
    for t in current(templates):
        deps = {r: t.needs(r) for r in t.resources}
        for r in t.resources:
            for dep, hops in compute_hop_distances(deps[r], deps.get).items():
                yield t.factory, *r.key, *dep.key, hops + 1


def deployment_waves(templates):
    for t in current(templates):
        deps = {r: set(t.needs(r)) for r in t.resources}
        waves = {}
        while ready := [r for r in deps if r not in waves and deps[r] <= waves.keys()]:
            waves |= {
                r: max((waves[dep] + 1 for dep in deps[r]), default=0) for r in ready
            }
        for r in t.resources:
            yield t.factory, *r.key, len(deps[r]), waves.get(r), r not in waves


def unused_resources(templates):
    kinds = (
        "pipelines",
        "dataflows",
        "datasets",
        "linkedservices",
        "integrationruntimes",
    )
    for t in current(templates):
        triggers = t.of_kind("triggers")
        started = [
            r
            for r in triggers
            if names_equal(scalar(r.properties, "runtimeState"), "Started")
        ]
        used = compute_hop_distances(started, t.needs)
        reachable = compute_hop_distances(triggers, t.needs)
        referenced = {dep for r in t.resources for dep in t.needs(r) if dep is not r}
        for r in t.resources:
            if r.kind in kinds and r not in used:
                reason = "unreachable" if r in referenced else "unreferenced"
                yield t.factory, *r.key, "stopped_trigger" if r in reachable else reason


def trigger_reach(templates):
    def resolve_workflows(template, names):
        return [
            workflow for name in names if (workflow := template.find("pipelines", name))
        ]

    def get_callee_names(workflow):
        calls = (
            a
            for a in workflow.nested
            if names_equal(scalar(a, "type"), "ExecutePipeline")
        )
        return [scalar(a, "typeProperties.pipeline.referenceName") for a in calls]

    for t in current(templates):
        call_graph = {
            w: resolve_workflows(t, get_callee_names(w)) for w in t.of_kind("pipelines")
        }
        for trigger in t.of_kind("triggers"):
            state = scalar(trigger.properties, "runtimeState")
            root_workflows = resolve_workflows(
                t, shredding.get_triggered_workflows(trigger)
            )
            for workflow, depth in compute_hop_distances(
                root_workflows, call_graph.get
            ).items():
                yield t.factory, trigger.name, workflow.name, depth, state


def schedule_load(templates):
    runs = set()
    for t in current(templates):
        workflow_counts = {row[0]: row[3] for row in shredding.triggers(t)}
        for row in shredding.trigger_times(t):
            if names_equal(row[4], "Started"):
                runs.add(
                    (fold(row[-1]), row[2], t.factory, row[0], workflow_counts[row[0]])
                )
    for slot, group in group_by(runs, lambda run: run[:2]).items():
        yield *slot, len(group), len({run[2] for run in group}), sum(
            run[4] for run in group
        )
