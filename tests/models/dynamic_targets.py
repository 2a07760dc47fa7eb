"""Resolve parameterized datasets to their tables by traversing every call path."""

import re
from functools import cache
from itertools import product

from tests.models.factories import current, compute_hop_distances
from tests.models.template import iter_child_activities
from tests.models.values import (
    get_path,
    elements,
    coalesce,
    fold,
    get_members,
    parse,
    names_equal,
    scalar,
)

_PIPELINE_REFERENCE_PATH = "pipelineReference.referenceName"
_TOKEN_PATTERN = re.compile(r"(?:'[^']*')+|\w+|\S")
_INTERPOLATION_PATTERN = re.compile(r"@\{((?:'[^']*'|[^}'])*)\}")


def get_member(value, name):
    return next(
        (member for key, member in get_members(value, "") if names_equal(key, name)),
        None,
    )


def _call(name, arguments, scope):
    string_args = list(map(scalar, arguments))
    if name in ("pipeline", "dataset", "item") and not arguments:
        return scope.get(name)
    if name == "createarray" and None not in arguments:
        return arguments
    if name == "concat" and None not in string_args:
        return "".join(string_args)
    if len(string_args) == 1 and string_args[0] is not None:
        (text,), variables = string_args, scope.get("variables")
        results = dict(
            toupper=text.upper(),
            tolower=text.lower(),
            variables=get_member(variables, text),
        )
        return results.get(name)
    return None


def _evaluate_term(tokens, scope):
    token, value = tokens.pop(0), None
    if token.startswith("'"):
        value = token[1:-1].replace("''", "'")
    elif tokens[:1] == ["("]:
        arguments = []
        while tokens.pop(0) != ")" and (
            arguments or tokens[0] != ")" or not tokens.pop(0)
        ):
            arguments.append(_evaluate_term(tokens, scope))
        value = _call(token.lower(), arguments, scope)
    while tokens[:1] == ["."]:
        value, tokens[:2] = get_member(value, tokens[1]), []
    return value


def _evaluate_expression(text, scope):
    tokens = _TOKEN_PATTERN.findall(text)
    try:
        value = _evaluate_term(tokens, scope)
    except IndexError:
        return None
    return None if tokens else value


def _unwrap_expression(setting):
    return (
        get_path(setting, "value")
        if names_equal(scalar(setting, "type"), "Expression")
        else setting
    )


def _is_literal(setting):
    text = scalar(_unwrap_expression(setting)) or ""
    return not re.search(r"(?s)^@|@\{|^\[parameters\('.*'\)\]\Z", text)


def evaluate_setting(setting, scope):
    text = _unwrap_expression(setting)
    if _is_literal(setting):
        return text
    if match := re.fullmatch(r"(?s)\[parameters\('(.*)'\)\]", text):
        return get_member(scope["roots"], match[1]) if fold(match[1]) else None
    if re.match(r"@(?!\{)", text):
        return _evaluate_expression(text[1:], scope)
    parts = [
        _evaluate_expression(p, scope) if i % 2 else p
        for i, p in enumerate(_INTERPOLATION_PATTERN.split(text))
    ]
    return _call("concat", parts, scope)


def _evaluate_members(node, path, scope, key=""):
    return {
        fold(k): evaluate_setting(get_path(v, key), scope)
        for k, v in reversed(get_members(node, path))
    }


def _find_called_workflow(template, activity):
    is_call = names_equal(scalar(activity, "type"), "ExecutePipeline")
    name = scalar(activity, "typeProperties.pipeline.referenceName")
    return template.find("pipelines", name) if is_call else None


def _iter_dataset_references(template, activity, scope):
    for reference in [
        *elements(activity, "inputs"),
        get_path(activity, "typeProperties.dataset"),
    ]:
        yield "read", reference, scope
    yield from (
        ("write", reference, scope) for reference in elements(activity, "outputs")
    )
    dataflow = template.find(
        "dataflows", scalar(activity, "typeProperties.dataflow.referenceName")
    )
    for key in ("sources", "transformations", "sinks") if dataflow else ():
        for step in elements(dataflow.settings, key):
            access = "write" if key == "sinks" else "read"
            yield access, get_path(step, "dataset"), {"roots": scope["roots"]}


def _resolve_target(dataset, reference, scope, global_scope):
    defaults = _evaluate_members(
        dataset.properties, "parameters", global_scope, "defaultValue"
    )
    dataset_scope = global_scope | {
        "dataset": defaults | _evaluate_members(reference, "parameters", scope)
    }
    settings = [get_path(dataset.settings, key) for key in ("schema", "table")]
    names = [
        fold(scalar(evaluate_setting(setting, dataset_scope))) for setting in settings
    ]
    if any(
        setting is not None and name is None for setting, name in zip(settings, names)
    ):
        return *names, "unresolved"
    return *names, "literal" if all(map(_is_literal, settings)) else "resolved"


@cache
def _find_reachable_workflows(template, workflow):
    def get_callees(caller):
        return filter(
            None,
            (_find_called_workflow(template, activity) for activity in caller.nested),
        )

    return frozenset(compute_hop_distances([workflow], get_callees))


def _simulate_workflow(
    template, workflow, arguments, global_scope, call_stack, visited
):
    """Yield table accesses, skipping repeat runs with the same arguments and reachable ancestors."""
    if (
        run_key := (
            workflow,
            repr(arguments),
            _find_reachable_workflows(template, workflow) & {*call_stack},
        )
    ) in visited:
        return
    visited.add(run_key)
    variables = _evaluate_members(
        workflow.properties, "variables", global_scope, "defaultValue"
    )
    setters = [
        (fold(scalar(a, "typeProperties.variableName")), a) for a in workflow.nested
    ]
    for name, setter in setters:
        setting = get_path(setter, "typeProperties.value")
        is_set_once = sum(name == other_name for other_name, _ in setters) == 1
        is_constant = (
            is_set_once
            and names_equal(scalar(setter, "type"), "SetVariable")
            and _is_literal(setting)
        )
        variables[name] = _unwrap_expression(setting) if is_constant else None
    parameters = (
        _evaluate_members(
            workflow.properties, "parameters", global_scope, "defaultValue"
        )
        | arguments
    )
    workflow_scope = {
        "pipeline": global_scope["pipeline"] | {"parameters": parameters},
        "variables": variables,
    }

    def visit(activity, scope):
        for access, reference, reference_scope in _iter_dataset_references(
            template, activity, scope
        ):
            dataset = template.find("datasets", scalar(reference, "referenceName"))
            if dataset and get_path(dataset.settings, "table") is not None:
                names = (
                    workflow.name,
                    scalar(activity, "name") or "",
                    access,
                    dataset.name,
                )
                yield *map(fold, names), *_resolve_target(
                    dataset, reference, reference_scope, global_scope
                )
        if (
            callee := _find_called_workflow(template, activity)
        ) and callee not in call_stack:
            callee_args = _evaluate_members(
                activity, "typeProperties.parameters", scope
            )
            yield from _simulate_workflow(
                template,
                callee,
                callee_args,
                global_scope,
                [*call_stack, callee],
                visited,
            )
        child_scopes = [scope]
        if names_equal(scalar(activity, "type"), "ForEach"):
            items = evaluate_setting(get_path(activity, "typeProperties.items"), scope)
            child_scopes = [
                scope | {"item": item}
                for item in (items if type(items) is list else [None])
            ]
        for child_scope, child in product(
            child_scopes, iter_child_activities(activity)
        ):
            yield from visit(child, child_scope)

    for activity in elements(workflow.properties, "activities"):
        yield from visit(activity, global_scope | workflow_scope)


def _find_entry_points(template):
    triggered = [
        (fold(trigger.name), workflow, invocation)
        for trigger in template.of_kind("triggers")
        for invocation in elements(trigger.properties, "pipelines")
        if (
            workflow := template.find(
                "pipelines", scalar(invocation, _PIPELINE_REFERENCE_PATH)
            )
        )
    ]
    reachable = {
        w
        for _, workflow, _ in triggered
        for w in _find_reachable_workflows(template, workflow)
    }
    return triggered + [
        (None, w, None) for w in template.of_kind("pipelines") if w not in reachable
    ]


def resolve_dynamic_targets(templates, parameter_files):
    for template in current(templates):
        factory_files = sorted(
            (f for f in parameter_files if f["factory_id"] == template.factory),
            key=lambda f: f["file_id"],
        )
        bodies_by_stage = {
            fold(f["stage_name"]): body
            for f in factory_files
            if (body := parse(f["body"])) is not None
        }
        for stage, body in [*bodies_by_stage.items(), ("(defaults)", None)]:
            template_parameters = {
                name: coalesce(
                    get_path(get_member(get_path(body, "parameters"), name), "value"),
                    get_path(declaration, "defaultValue"),
                )
                for name, declaration in get_members(template.json, "parameters")
            }
            global_parameters = {}
            for resource in reversed(template.of_kind("globalparameters")):
                global_parameters |= _evaluate_members(
                    resource.json, "properties", {"roots": template_parameters}, "value"
                )
            global_scope = {
                "roots": template_parameters,
                "pipeline": {"globalParameters": global_parameters},
            }
            for trigger, workflow, invocation in _find_entry_points(template):
                arguments = _evaluate_members(invocation, "parameters", global_scope)
                rows = _simulate_workflow(
                    template, workflow, arguments, global_scope, [workflow], set()
                )
                yield from ((template.factory, stage, trigger, *row) for row in rows)
