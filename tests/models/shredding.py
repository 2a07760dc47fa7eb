"""Reference models of one template's shredded tables. Rows are tuples without the template ID."""

import re
from collections import Counter

from tests.models.values import (
    get_path,
    boolean,
    elements,
    coalesce,
    deduplicate,
    fold,
    get_json_fragment,
    group_by,
    integer,
    parse_iso_timestamp,
    get_members,
    join_names,
    name_order,
    resolve_scalar,
    names_equal,
    scalar,
)


def _name(activity):
    return scalar(activity, "name") or ""


def _sort_activities(workflow):
    return sorted(
        workflow.tree, key=lambda a: (a.numbers[-1], name_order(a.name), a.path)
    )


def activity_tree(template):
    for workflow in template.of_kind("pipelines"):
        tree = workflow.tree
        for a in tree:
            yield (
                *(workflow.name, a.path, len(a.numbers), a.numbers[-1], a.name, a.type),
                *((a.parent.name, a.parent.type) if a.parent else (None, None)),
                *(
                    a.if_branch,
                    a.switch_value,
                    scalar(a.test, "value"),
                    scalar(a.test, "type"),
                ),
                *(len(a.children), len(tree)),
            )


def activities_wide(template):
    for workflow in template.of_kind("pipelines"):
        tree = workflow.tree
        for leaf in [a for a in tree if not a.children] or [None]:
            path = [leaf] if leaf else []
            while path and path[0].parent:
                path.insert(0, path[0].parent)
            levels = [
                (
                    *(a.numbers[-1], a.name, a.type, len(a.children)),
                    coalesce(a.if_branch, a.switch_value) if a is leaf else None,
                    scalar(a.test, "value") if a is leaf.parent else None,
                )
                for a in path
            ]
            level1, level2, level3 = (levels + [(None, None, None, 0, None, None)] * 3)[
                :3
            ]
            yield (
                *(workflow.name, level1[0], level2[0], level3[0], len(tree)),
                *(*level1[1:4], level1[5], *level2[1:], *level3[1:3], level3[4]),
            )


def all_activities(template):
    for workflow in template.of_kind("pipelines"):
        for ordinal, (level, a) in enumerate(workflow.searched, 1):
            yield workflow.name, ordinal, level, _name(a), scalar(
                a, "type"
            ), get_json_fragment(a)


def activity_references(template):
    for workflow in template.of_kind("pipelines"):
        counts = Counter()
        for level, a in workflow.searched:
            for direction, key in (("Input", "inputs"), ("Output", "outputs")):
                for ref in elements(a, key):
                    counts[fold(_name(a)), direction] += 1
                    name = scalar(ref, "referenceName")
                    dataset = template.find("datasets", name)
                    yield (
                        *(
                            workflow.name,
                            _name(a),
                            direction,
                            counts[fold(_name(a)), direction],
                        ),
                        *(level, scalar(a, "type"), name, scalar(ref, "type")),
                        *(
                            dataset and get_linked_service_name(dataset),
                            get_json_fragment(ref),
                        ),
                    )


def get_linked_service_name(dataset):
    return scalar(dataset.properties, "linkedServiceName.referenceName") or ""


def activity_policies(template):
    for workflow in template.of_kind("pipelines"):
        with_retry = [
            a for a in workflow.tree if integer(a.json, "policy.retry") is not None
        ]
        for a in deduplicate(
            sorted(with_retry, key=lambda a: a.path), lambda a: fold(a.name)
        ):
            policy = get_path(a.json, "policy")
            settings = get_path(a.json, "typeProperties")
            yield (
                *(workflow.name, a.name, a.type, scalar(policy, "timeout")),
                *(integer(policy, "retry"), integer(policy, "retryIntervalInSeconds")),
                *(boolean(policy, "secureOutput"), boolean(policy, "secureInput")),
                *(
                    integer(settings, "dataIntegrationUnits"),
                    boolean(settings, "enableStaging"),
                ),
            )


def foreach_loops(template):
    for workflow in template.of_kind("pipelines"):
        for ordinal, a in workflow.top_level("ForEach"):
            items = get_path(a, "typeProperties.items")
            yield (
                *(workflow.name, ordinal, _name(a), scalar(a, "type")),
                *(scalar(items, "value"), scalar(items, "type")),
                integer(a, "typeProperties.batchCount"),
            )


def copy_attributes(template):
    def flatten(value, keys):
        for key, member in value.items():
            if isinstance(member, dict):
                yield from flatten(member, (*keys, key))
            else:
                yield ".".join((*keys, key)), coalesce(
                    scalar(member), get_json_fragment(member)
                )

    for workflow in template.of_kind("pipelines"):
        rows = [
            (_name(a), *leaf)
            for _, a in workflow.top_level("Copy")
            for leaf in flatten(a, ())
        ]
        for key, group in group_by(rows, lambda row: row[:2]).items():
            values = [row[2] for row in group if row[2] not in (None, "[]")]
            yield workflow.name, *key, max(values, default=None)


def _number_activity_rows(template, extract_rows):
    for workflow in template.of_kind("pipelines"):
        rows = [(a, row) for a in _sort_activities(workflow) for row in extract_rows(a)]
        for ordinal, (a, row) in enumerate(rows, 1):
            yield workflow.name, a.name, ordinal, a.type, *row


def lookup_queries(template):
    def extract_rows(a):
        query = scalar(a.json, "typeProperties.source.query.value")
        if names_equal(a.type, "Lookup") and query is not None:
            yield (query,)

    return _number_activity_rows(template, extract_rows)


def variable_assignments(template):
    def extract_rows(a):
        settings = get_path(a.json, "typeProperties")
        if names_equal(a.type, "SetVariable"):
            yield scalar(settings, "variableName"), scalar(settings, "value.value")

    return _number_activity_rows(template, extract_rows)


def sql_queries(template):
    def extract_rows(a):
        source = get_path(a.json, "typeProperties.source")
        if resolve_scalar(source, "sqlReaderQuery") is not None:
            yield resolve_scalar(source, "sqlReaderQuery"), scalar(
                source, "sqlReaderQuery.type"
            )
        for script in elements(a.json, "typeProperties.scripts"):
            if isinstance(get_path(script, "text"), dict):
                yield scalar(script, "text.value"), scalar(script, "text.type")

    return _number_activity_rows(template, extract_rows)


def procedure_name(name):
    parts, in_brackets = [""], False
    for character in name.replace("[[", "["):
        in_brackets = {"[": True, "]": False}.get(character, in_brackets)
        if character == "." and not in_brackets:
            parts.append("")
        else:
            parts[-1] += character
    schema, procedure = ["", *(part.strip(" []") for part in parts)][-2:]
    return f"[{schema or 'dbo'}].[{procedure}]"


def procedure_parameters(template):
    for workflow in template.of_kind("pipelines"):
        call_counts = Counter()
        for a in _sort_activities(workflow):
            is_lookup = names_equal(a.type, "Lookup")
            settings = get_path(
                a.json, "typeProperties.source" if is_lookup else "typeProperties"
            )
            key = "sqlReaderStoredProcedureName" if is_lookup else "storedProcedureName"
            if a.type is None or resolve_scalar(settings, key) is None:
                continue
            call_counts[is_lookup] += 1
            call_key = (workflow.name, a.name, is_lookup, call_counts[is_lookup])
            call_details = (a.type, procedure_name(resolve_scalar(settings, key)))
            parameters = get_members(settings, "storedProcedureParameters")
            for ordinal, (name, p) in list(enumerate(parameters, 1)) or [
                (0, (None, None))
            ]:
                values = (
                    scalar(p, "type"),
                    scalar(p, "value.type"),
                    resolve_scalar(p, "value"),
                )
                yield *call_key, ordinal, *call_details, name, *values


def procedure_calls(template):
    groups = group_by(
        procedure_parameters(template), lambda row: (row[0], fold(row[6]), row[3])
    )
    for key, rows in groups.items():
        types = {row[5] for row in rows}
        counts = (
            sum(row[4] > 0 for row in rows),
            sum(row[-1] is not None for row in rows),
        )
        yield *key, join_names(types), len(types), *counts


def template_parameters(template):
    for name, p in get_members(template.json, "parameters"):
        if not re.fullmatch("default.properties..*.value", fold(name), re.DOTALL):
            yield name, scalar(p, "type"), scalar(p, "metadata"), scalar(
                p, "defaultValue"
            )


def global_parameters(template):
    for resource in template.of_kind("globalparameters"):
        for name, p in get_members(resource.properties, ""):
            default = scalar(template.referred(get_path(p, "value")), "defaultValue")
            yield resource.name, name, scalar(p, "type"), default


def runtimes(template):
    for runtime in template.of_kind("integrationRuntimes"):
        for kind, name in runtime.dependencies or [(None, None)]:
            yield runtime.name, kind, name or None, scalar(runtime.properties, "type")


def linked_services(template):
    for service in template.of_kind("linkedServices"):
        p = service.properties
        yield (
            *(service.name, scalar(p, "type")),
            *(scalar(p, "connectVia.referenceName"), scalar(p, "connectVia.type")),
            *(
                get_json_fragment(p, "parameters"),
                get_json_fragment(p, "annotations", null_for=([],)),
            ),
            *(get_json_fragment(service.settings), get_json_fragment(service.json)),
        )


def datasets(template):
    for dataset in template.of_kind("datasets"):
        p = dataset.properties
        location = get_path(dataset.settings, "location")
        yield (
            *(dataset.name, scalar(p, "type") or "", get_linked_service_name(dataset)),
            *(scalar(p, "folder.name"), scalar(p, "description")),
            *(
                get_json_fragment(p, "schema", null_for=([],)),
                get_json_fragment(p, "parameters"),
            ),
            *(
                get_json_fragment(p, "annotations", null_for=([],)),
                get_json_fragment(dataset.settings),
            ),
            *(
                resolve_scalar(dataset.settings, "table"),
                resolve_scalar(dataset.settings, "schema"),
            ),
            coalesce(scalar(location, "container"), scalar(location, "fileSystem")),
            *(scalar(location, "folderPath"), scalar(location, "fileName")),
        )


def _target_location(settings):
    file_path = ["location.fileSystem", "location.folderPath", "location.fileName"]
    formats = (
        (".", ["schema", "table"]),
        ("/", file_path),
        ("/", file_path[1:]),
        ("", ["table"]),
    )
    for separator, paths in formats:
        parts = [scalar(settings, path) for path in paths]
        if None not in parts:
            return separator.join(parts)
    return "Dynamic/Parameter"


def dataflow_steps(template):
    for flow in template.of_kind("dataflows"):
        for step_type in ("Source", "Sink", "Transformation"):
            for position, step in enumerate(
                elements(flow.settings, f"{step_type.lower()}s")
            ):
                name = scalar(step, "dataset.referenceName")
                if name is None and step_type == "Transformation":
                    continue
                dataset = template.find("datasets", name)
                p = dataset and dataset.properties
                paths = ("type", "linkedServiceName.referenceName", "folder.name")
                yield (
                    *(flow.name, step_type, position, _name(step), name or ""),
                    *(scalar(p, path) or "" for path in paths),
                    _target_location(get_path(p, "typeProperties")),
                )


def dataflow_dependencies(template):
    for flow in template.of_kind("dataflows"):
        for dependency in flow.dependencies or [("", "")]:
            yield flow.name, *dependency, scalar(flow.properties, "type")


def dataflows(template):
    for flow in template.of_kind("dataflows"):
        yield flow.name, scalar(flow.properties, "type"), len(flow.dependencies)


def _count_parameters(workflow):
    parameters = get_members(workflow.properties, "parameters")
    return len(parameters), sum(
        scalar(p, "defaultValue") is not None for _, p in parameters
    )


def workflows(template):
    for w in template.of_kind("pipelines"):
        yield w.name, len(w.tree), *_count_parameters(w), len(w.dependencies)


def workflow_parameters(template):
    for w in template.of_kind("pipelines"):
        for name, p in get_members(w.properties, "parameters"):
            yield w.name, name, scalar(p, "type"), scalar(
                p, "defaultValue"
            ), *_count_parameters(w)


def workflow_dependencies(template):
    for workflow in template.of_kind("pipelines"):
        for dependency in workflow.dependencies:
            yield workflow.name, *dependency


def dependency_lists(template):
    groups = group_by(
        workflow_dependencies(template), lambda row: (row[0], fold(row[1]))
    )
    for key, rows in groups.items():
        yield *key, len(rows), join_names(row[2] for row in rows)


def _get_state_and_type(trigger):
    return scalar(trigger.properties, "runtimeState"), scalar(
        trigger.properties, "type"
    )


def _parse_recurrence(trigger):
    r = get_path(trigger.settings, "recurrence")
    start_time = parse_iso_timestamp(scalar(r, "startTime"))
    return (
        scalar(r, "frequency"),
        integer(r, "interval"),
        start_time,
        scalar(r, "timeZone"),
    )


def get_triggered_workflows(trigger):
    pipelines = elements(trigger.properties, "pipelines")
    names = (
        scalar(pipeline, "pipelineReference.referenceName") for pipeline in pipelines
    )
    return deduplicate((name for name in names if name is not None), fold)


def triggers(template):
    for t in template.of_kind("triggers"):
        names = get_triggered_workflows(t)
        yield t.name, *_get_state_and_type(t), len(names), join_names(
            names
        ), *_parse_recurrence(t)


def trigger_details(template):
    for t in template.of_kind("triggers"):
        state, trigger_type = _get_state_and_type(t)
        for position, pipeline in enumerate(
            elements(t.properties, "pipelines") or [None]
        ):
            yield (
                *(
                    t.name,
                    position,
                    scalar(pipeline, "pipelineReference.referenceName"),
                ),
                scalar(pipeline, "pipelineReference.type") or "",
                *(scalar(t.json, "apiVersion") or "", trigger_type or "", state or ""),
                *(scalar(t.properties, "description"), *_parse_recurrence(t)),
                *(
                    scalar(t.settings, f"blobPath{anchor}With")
                    for anchor in ("Begins", "Ends")
                ),
                *(scalar(t.settings, "scope"), get_json_fragment(t.settings, "events")),
                get_json_fragment(t.settings, "recurrence.schedule", null_for=([], {})),
                *(
                    get_json_fragment(t.settings),
                    get_json_fragment(pipeline, "parameters", null_for=([], {})),
                ),
                get_json_fragment(t.json, "dependsOn", null_for=([],)),
            )


def trigger_times(template):
    for t in template.of_kind("triggers"):
        times = sorted(
            f"{hour:02}:{minute:02}"
            for hour in map(integer, elements(t.settings, "recurrence.schedule.hours"))
            for minute in map(
                integer, elements(t.settings, "recurrence.schedule.minutes")
            )
            if hour in range(24) and minute in range(60)
        )
        for ordinal, time in enumerate(times, 1):
            yield t.name, ordinal, time, len(times), *_get_state_and_type(
                t
            ), *_parse_recurrence(t)


def trigger_parameters(template):
    for t in template.of_kind("triggers"):
        parameter_rows = [
            (
                name,
                *(
                    scalar(template.referred(value), key)
                    for key in ("type", "defaultValue")
                ),
            )
            for pipeline in elements(t.properties, "pipelines")
            for name, value in get_members(pipeline, "parameters")
        ]
        distinct_rows = deduplicate(parameter_rows, lambda row: tuple(map(fold, row)))
        for row in distinct_rows:
            yield t.name, *row, scalar(t.properties, "runtimeState"), len(distinct_rows)


def trigger_workflows(template):
    for t in template.of_kind("triggers"):
        names = [name for name in get_triggered_workflows(t) if fold(name)]
        for name in names:
            yield t.name, name, scalar(t.properties, "runtimeState"), len(names)
