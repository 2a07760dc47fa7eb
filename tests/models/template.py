"""Python object model of a Data Factory ARM template."""

import re
from dataclasses import dataclass, field

from tests.models.values import (
    get_path,
    elements,
    deduplicate,
    fold,
    get_members,
    name_order,
    parse,
    names_equal,
    scalar,
    strip_whitespace,
)

_TYPE_PREFIX = "microsoft.datafactory/factories/"


def iter_child_activities(activity):
    for key in (
        "activities",
        "ifTrueActivities",
        "ifFalseActivities",
        "defaultActivities",
    ):
        yield from elements(activity, f"typeProperties.{key}")
    for case in elements(activity, "typeProperties.cases"):
        yield from elements(case, "activities")


@dataclass
class Activity:
    """A node in a workflow's activity tree, which is limited to three levels."""

    json: object
    numbers: tuple
    parent: "Activity | None"
    if_branch: str | None
    switch_value: str | None
    children: list = field(default_factory=list)

    @property
    def name(self):
        return scalar(self.json, "name") or ""

    @property
    def type(self):
        return scalar(self.json, "type")

    @property
    def path(self):
        return ".".join(map(str, self.numbers))

    @property
    def test(self):
        key = {"ifcondition": "expression", "switch": "on"}.get(fold(self.type))
        return get_path(self.json, f"typeProperties.{key}") if key else None

    def branches(self):
        settings = get_path(self.json, "typeProperties")
        if names_equal(self.type, "ForEach"):
            return [(child, None, None) for child in elements(settings, "activities")]
        if names_equal(self.type, "IfCondition"):
            return [
                (child, branch, None)
                for branch in ("False", "True")
                for child in elements(settings, f"if{branch}Activities")
            ]
        if names_equal(self.type, "Switch"):
            cases = list(elements(settings, "cases"))
            cases.sort(key=lambda case: name_order(scalar(case, "value")))
            return [
                (child, None, scalar(case, "value"))
                for case in cases
                for child in elements(case, "activities")
            ]
        return []


class Resource:
    def __init__(self, position, json):
        self.position = position
        self.json = json
        self.kind = fold(scalar(json, "type")).removeprefix(_TYPE_PREFIX)
        name = scalar(json, "name") or ""
        self.name = name.replace("[concat(parameters('factoryName'), '/", "").replace(
            "')]", ""
        )
        self.key = (self.kind, fold(self.name))
        self.properties = get_path(json, "properties")
        self.settings = get_path(json, "properties.typeProperties")

    @property
    def dependencies(self):
        paths = [
            entry.replace("[concat(variables('factoryId'), '/", "").replace("')]", "")
            for entry in elements(self.json, "dependsOn")
            if isinstance(entry, str)
        ]
        pairs = [(*path.split("/"), "")[:2] for path in paths]
        return deduplicate(pairs, lambda pair: tuple(map(fold, pair)))

    def top_level(self, activity_type):
        numbered = enumerate(elements(self.properties, "activities"), 1)
        return [
            (i, a) for i, a in numbered if names_equal(scalar(a, "type"), activity_type)
        ]

    @property
    def tree(self):
        activities = []

        def visit(branches, parent):
            for ordinal, (json, if_branch, switch_value) in enumerate(branches, 1):
                ordinals = (*(parent.numbers if parent else ()), ordinal)
                activity = Activity(json, ordinals, parent, if_branch, switch_value)
                activities.append(activity)
                if parent:
                    parent.children.append(activity)
                if len(ordinals) < 3:
                    visit(activity.branches(), activity)

        visit([(a, None, None) for a in elements(self.properties, "activities")], None)
        return activities

    @property
    def nested(self):
        activities = list(elements(self.properties, "activities"))
        for activity in activities:
            activities.extend(iter_child_activities(activity))
        return activities

    @property
    def searched(self):
        def visit(value, level):
            if isinstance(value, list):
                for element in value:
                    yield from visit(element, level + 1)
            for key, member in get_members(value, ""):
                if key == "activities" and isinstance(member, list):
                    yield from ((level, activity) for activity in member)
                yield from visit(member, level + 1)

        return sorted(visit(self.json, 0), key=lambda entry: entry[0])


class Template:
    def __init__(self, row):
        self.id = row["template_id"]
        self.factory = row["factory_id"]
        self.description = row["description"]
        self.exported_at = row["exported_at"]
        self.text = strip_whitespace(row["body"])
        self.json = parse(row["body"])
        self.resources = [
            Resource(position, json)
            for position, json in enumerate(elements(self.json, "resources"))
            if (fold(scalar(json, "type")) or "").startswith(_TYPE_PREFIX)
        ]
        self._by_key = {resource.key: resource for resource in self.resources}
        self.is_valid = self.json is not None
        self.is_sound = self.is_valid and len(self._by_key) == len(self.resources)

    def of_kind(self, kind):
        return [
            resource for resource in self.resources if names_equal(resource.kind, kind)
        ]

    def find(self, kind, name):
        return self._by_key.get((fold(kind), fold(name))) if fold(name) else None

    def needs(self, resource):
        return [dep for pair in resource.dependencies if (dep := self.find(*pair))]

    def referred(self, value):
        match = re.fullmatch(
            r"\[parameters\('(.*)'\)\]", scalar(value) or "", re.DOTALL
        )
        if not match or not fold(match[1]):
            return None
        return next(
            (
                p
                for key, p in get_members(self.json, "parameters")
                if names_equal(key, match[1])
            ),
            None,
        )
