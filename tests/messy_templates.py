"""Synthetic templates that are deliberately corrupted: any value may be missing or of any type."""

import json
import random
from datetime import datetime, timedelta

from tests.builders import activity, expression, pointer, resource
from tests.models.values import Number, spell

_NAMES = [
    "a",
    "b",
    "Ärger",
    "c.d",
    "e/f",
    "ship 🚢",
    "ｚ",
    " a",
    "",
    "7",
    "true",
    "~x",
    "[g]",
]
_TEXTS = [
    *(
        "plain",
        "",
        " ",
        "NULL",
        "[]",
        "{}",
        "[1]",
        '{"name":"x"}',
        ' {"type":"Copy"}',
        "~",
        "~~[",
    ),
    *(
        'say "[hi]"',
        "end\\",
        "\\uD83D\\uDEA2",
        "\\🚢",
        "tab\there\nline",
        '"~',
        '","~x',
        "港口",
    ),
    *(
        "12",
        "-3",
        "08",
        "true",
        "false",
        "True",
        "null",
        "[parameters('A')]",
        "[parameters('')]",
    ),
]
_NUMBERS = [Number(text) for text in ("1.50", "12345678901234567.25", "-1e400")]
_PROCEDURES = [
    *("p", "dbo.P ", "[[a.b].[p]", "db..p", " s . [p] "),
    *("[open.p", "a]b.c", "@item().x", ""),
]
_TIMES = [
    *(
        "2024-03-10T02:30:00",
        "2023-12-31T23:59:59.9995Z",
        "2023-01-01T00:00:00.00049999Z",
    ),
    *("2023-02-30T00:00:00", "2023-01-01T24:00:00", "1969-12-31T23:59:59.9994", "soon"),
]
_MALFORMED_BODIES = [
    *(
        None,
        "",
        " \n",
        "null",
        "7",
        '"{}"',
        "{",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ),
    *(
        "{} {}",
        "{},{}",
        "{}]",
        '{},"x"]',
        '{"a":"\x01"}',
        '{"a":"\\x"}',
        "{}//c",
        "\ufeff{}",
    ),
    *(
        '{"a":\f1}',
        "{a:1}",
        '{"a":+1}',
        '{"a":.5}',
        '{"a":Infinity}',
        "[01.5]",
        "{1.5:2.5}",
    ),
    *(
        '""',
        '{}],"values":[{},{}',
        "{},{}]}",
        '{"resources":[1,]}',
        '{"resources":[{"a":1]}',
    ),
]
_MINIMAL_BODIES = [
    "{}",
    "[]",
    '[{"resources":[]}]',
    '\f {"resources":{"a":1},"parameters":[1]}\r\n',
]


class _TemplateGenerator(random.Random):
    def name(self):
        name = self.choice(_NAMES)
        return self.choice([name, name, name.upper(), f"{name}  "])

    def scalar(self):
        return self.choice(
            [*_TEXTS, 0, 8, -1, 2**31, 10**30, *_NUMBERS, True, False, None]
        )

    def anything(self, depth=2):
        if depth == 0 or self.random() < 0.5:
            return self.scalar()
        if self.random() < 0.5:
            return self.some(lambda: self.anything(depth - 1))
        keys = self.some(lambda: self.choice([*_NAMES, "activities", "value", "type"]))
        return {key: self.anything(depth - 1) for key in keys}

    def some(self, generate, max_count=3):
        return [generate() for _ in range(self.randint(0, max_count))]

    def by_name(self, generate):
        return {name: generate() for name in self.some(self.name, 5)}

    def setting(self, options=_TEXTS):
        return self.choice([str, expression])(self.choice(options))

    def pointer(self):
        return {
            **pointer(self.name()),
            "type": "Reference",
            "parameters": self.anything(),
        }

    def declaration(self):
        return {
            "type": self.name(),
            "metadata": self.anything(),
            "defaultValue": self.anything(),
        }

    def passed(self):
        return self.choice([self.anything(), f"[parameters('{self.name()}')]"])

    def activities(self, depth):
        return (
            self.some(lambda: self.activity(depth), 4 if depth == 1 else 2)
            if depth < 6
            else []
        )

    def activity(self, depth):
        def make_procedure_call(key):
            parameters = self.by_name(
                lambda: {"type": "String", "value": self.setting()}
            )
            return {
                key: self.setting(_PROCEDURES),
                "storedProcedureParameters": parameters,
            }

        def make_children():
            return self.activities(depth + 1)

        def make_source():
            return {"query": self.setting(), "sqlReaderQuery": self.setting()}

        settings_builders = {
            "ForEach": lambda: dict(
                items=self.setting(), batchCount="4", activities=make_children()
            ),
            "Until": lambda: dict(
                expression=self.setting(), activities=make_children()
            ),
            "IfCondition": lambda: dict(
                expression=self.setting(),
                ifTrueActivities=make_children(),
                ifFalseActivities=make_children(),
            ),
            "Switch": lambda: dict(
                on=self.setting(),
                cases=self.some(
                    lambda: {"value": self.name(), "activities": make_children()}
                ),
                defaultActivities=make_children(),
            ),
            "Copy": lambda: dict(
                source=make_source(),
                sink={
                    "preCopyScript": self.setting(),
                    "options": self.by_name(self.anything),
                },
                enableStaging=self.scalar(),
                dataIntegrationUnits=self.scalar(),
            ),
            "Lookup": lambda: dict(
                source=make_source()
                | make_procedure_call("sqlReaderStoredProcedureName")
            ),
            "SqlServerStoredProcedure": lambda: make_procedure_call(
                "storedProcedureName"
            ),
            "Script": lambda: dict(scripts=self.some(lambda: {"text": self.setting()})),
            "SetVariable": lambda: dict(variableName=self.name(), value=self.setting()),
            "ExecutePipeline": lambda: dict(pipeline=self.pointer()),
            "ExecuteDataFlow": lambda: dict(dataflow=self.pointer()),
        }
        kind = self.choice([*settings_builders, "Copy", "Copy"])
        raw_kind = self.choice([kind, kind, kind.upper(), f"{kind} "])
        return {
            **activity(self.name(), raw_kind, **settings_builders[kind]()),
            "policy": {
                "timeout": "1:00",
                "retry": self.scalar(),
                "secureInput": self.scalar(),
            },
            "inputs": self.some(self.pointer, 2),
            "outputs": self.some(self.pointer, 2),
        }

    def trigger(self):
        schedule_values = [0, 5, "5", 23, 24, 59, 60, -1, "x", None]
        recurrence = {
            "frequency": self.choice(["Day", "Week", "Hour", "Month"]),
            "interval": self.choice([1, 2, self.scalar()]),
            "startTime": self.choice(_TIMES),
            "timeZone": self.choice(["UTC", "utc ", "Tokyo Standard Time"]),
            "schedule": {
                unit: self.some(lambda: self.choice(schedule_values))
                for unit in ("hours", "minutes")
            },
        }
        return dict(
            runtimeState=self.choice(["Started", "started ", "Stopped"]),
            pipelines=self.some(
                lambda: dict(
                    pipelineReference=self.pointer(),
                    parameters=self.by_name(self.passed),
                )
            ),
            typeProperties={
                "recurrence": recurrence,
                "events": self.anything(),
                "scope": "all",
            },
        )

    def dataset(self):
        keys = self.sample(["container", "fileSystem", "folderPath", "fileName"], 3)
        return dict(
            linkedServiceName=self.pointer(),
            folder={"name": self.name()},
            schema=self.anything(),
            typeProperties={
                "schema": self.setting(_NAMES),
                "table": self.choice([self.name(), self.setting()]),
                "location": {key: self.setting() for key in keys},
            },
        )

    def dataflow(self):
        def make_steps():
            return self.some(lambda: {"name": self.name(), "dataset": self.pointer()})

        return dict(
            typeProperties=dict(
                sources=make_steps(), sinks=make_steps(), transformations=make_steps()
            )
        )

    def resources(self):
        builders = {
            "pipelines": lambda: dict(
                activities=self.activities(1), parameters=self.by_name(self.declaration)
            ),
            "datasets": self.dataset,
            "dataflows": self.dataflow,
            "triggers": self.trigger,
            "linkedServices": lambda: dict(
                connectVia=self.pointer(), typeProperties=self.anything()
            ),
            "integrationRuntimes": dict,
            "globalparameters": lambda: self.by_name(
                lambda: dict(type="int", value=self.passed())
            ),
            "networks/endpoints": dict,
        }
        for kind, build in builders.items():
            for name in self.sample(
                _NAMES, 9 if kind in ("datasets", "linkedServices") else 4
            ):
                dependencies = self.some(
                    lambda: f"{self.choice(list(builders))}/{self.name()}", 4
                )
                type_name = self.choice(["SnowflakeV2", "snowflake ", "Other"])
                properties = {
                    "type": type_name,
                    "annotations": self.anything(),
                    **build(),
                }
                yield resource(
                    self.choice([kind, f"{kind.upper()} "]),
                    name,
                    dependencies,
                    **properties,
                )

    def corrupt(self, value, rate):
        if self.random() < rate:
            return self.anything()
        if isinstance(value, list):
            return [self.corrupt(element, rate) for element in value]
        if isinstance(value, dict):
            return {
                k: self.corrupt(v, rate)
                for k, v in value.items()
                if self.random() >= rate
            }
        return value

    def spell(self, document):
        json_options = dict(
            indent=self.choice([None, 1, "\t"]), ensure_ascii=self.random() < 0.5
        )
        return self.choice(["", " \f\n"]) + spell(document, **json_options)


def generate_messy_templates(seed, num_factories=8):
    """Generate rows for ``factory_templates`` and ``parameter_files``."""
    generator = _TemplateGenerator(seed)
    bodies = []
    for factory_id in range(1, num_factories + 1):
        document = {"parameters": generator.by_name(generator.declaration)}
        # Preserve resource names in most factories, since two missing names invalidate a template.
        preserved_keys = ["name"] if factory_id > 1 else []
        document["resources"] = [
            {
                key: value if key in preserved_keys else generator.corrupt(value, 0.03)
                for key, value in r.items()
            }
            for r in generator.resources()
        ] + generator.some(generator.anything)
        bodies += [(factory_id, generator.spell(document))] * 2
        for rate in (0, 0.003, 0.003):
            corrupted = {
                key: generator.corrupt(value, rate) for key, value in document.items()
            }
            bodies.append((factory_id, generator.spell(corrupted)))
    # Documents with no strings starting with "{" use a different parsing path.
    bodies = [(f, body.replace('"{', '"({') if f % 2 else body) for f, body in bodies]
    duplicates = [resource("datasets", "twin"), resource("DATASETS", "Twin ")]
    bodies += [
        (1, json.dumps({"resources": duplicates})),
        *((2, body) for body in _MALFORMED_BODIES),
    ]
    bodies += [(num_factories + 1, body) for body in _MINIMAL_BODIES] + [
        (num_factories + 2, "{")
    ]
    generator.shuffle(bodies)
    templates = [
        {
            "template_id": index * 1000,
            "factory_id": factory_id,
            "description": generator.choice([None, "export"]),
            "exported_at": datetime(2024, 1, 1) + timedelta(generator.randint(0, 180)),
            "body": body,
        }
        for index, (factory_id, body) in enumerate(bodies, 1)
    ]
    parameter_files = [
        {
            "file_id": file_id,
            "factory_id": generator.randint(1, num_factories + 2),
            "stage_name": generator.choice(["dev", "DEV ", "prod", None]),
            "body": generator.spell(
                generator.corrupt(
                    {
                        "parameters": generator.by_name(
                            lambda: {"value": generator.anything()}
                        )
                    },
                    0.1,
                )
            ),
        }
        for file_id in range(1, 40)
    ]
    return {"factory_templates": templates, "parameter_files": parameter_files}
