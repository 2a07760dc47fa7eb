"""Flatten triggers into tables of their workflows, schedules and parameters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import distinct_by, flat_map
from templatelens.functions.sql import let, alias_expressions, struct, unpack
from templatelens.functions.text import fold, fold_columns, join_names, matches
from templatelens.functions.times import parse_iso_time, round_to_millis
from templatelens.templates.documents import TRIGGERS, read_resources
from templatelens.templates.parameters import referred_parameter, with_root_parameters

TRIGGER_KEY = ("template_id", "trigger_name")

STARTED = "Started"

SETTINGS_PATH = "properties.typeProperties"
STATE = json.scalar_at("properties.runtimeState")
TYPE = json.scalar_at("properties.type")
WORKFLOW_REFERENCES = json.elements_at("properties.pipelines")
STARTED_WORKFLOW = json.scalar_at("pipelineReference.referenceName")

_MAX_VALUE_BY_UNIT = {"hours": 23, "minutes": 59}


def triggers(templates: DataFrame) -> DataFrame:
    """Return one row per trigger with its state, recurrence and the workflows it starts."""
    return _read_triggers(
        templates,
        runtime_state=STATE,
        trigger_type=TYPE,
        workflows=started_workflows(),
        **_recurrence_fields(),
    ).selectExpr(
        *TRIGGER_KEY,
        "runtime_state",
        "trigger_type",
        *alias_expressions(
            workflow_count="bigint(size(workflows))",
            workflow_list=join_names("workflows"),
        ),
        *_recurrence_fields(),
    )


def trigger_details(templates: DataFrame) -> DataFrame:
    """Return one row per workflow reference of each trigger, or a single row if it has none."""
    workflow_ref = json.read(
        "node",
        workflow_pos="i",
        workflow=STARTED_WORKFLOW,
        reference_type=json.scalar_at("pipelineReference.type"),
        parameters_json=json.fragment_at("parameters").null_if("[]").null_if("{}"),
    )
    schedule = json.fragment_at(f"{SETTINGS_PATH}.recurrence.schedule")
    settings = dict(
        api_version=json.scalar_at("apiVersion").or_empty(),
        trigger_type=TYPE.or_empty(),
        runtime_state=STATE.or_empty(),
        description=json.scalar_at("properties.description"),
        **_recurrence_fields(),
        blob_path_begins=json.scalar_at(f"{SETTINGS_PATH}.blobPathBeginsWith"),
        blob_path_ends=json.scalar_at(f"{SETTINGS_PATH}.blobPathEndsWith"),
        event_scope=json.scalar_at(f"{SETTINGS_PATH}.scope"),
        events_json=json.fragment_at(f"{SETTINGS_PATH}.events"),
        schedule_json=schedule.null_if("[]").null_if("{}"),
        type_properties_json=json.fragment_at(SETTINGS_PATH),
    )
    return (
        _read_triggers(
            templates,
            starts=WORKFLOW_REFERENCES,
            depends_on_json=json.fragment_at("dependsOn").null_if("[]"),
            **settings,
        )
        .selectExpr(
            "* EXCEPT (starts)",
            f"inline_outer(transform(starts, (node, i) -> {workflow_ref}))",
        )
        .selectExpr(
            *TRIGGER_KEY,
            "coalesce(workflow_pos, 0) AS workflow_pos",
            "workflow",
            "coalesce(reference_type, '') AS reference_type",
            *settings,
            "parameters_json",
            "depends_on_json",
        )
    )


def trigger_workflows(templates: DataFrame) -> DataFrame:
    """Return the distinct edges from triggers to the workflows they reference."""
    workflows = started_workflows().then(
        lambda names: f"filter({names}, n -> rtrim(n) <> '')"
    )
    return (
        _read_triggers(templates, runtime_state=STATE, workflows=workflows)
        .selectExpr("*", "bigint(size(workflows)) AS workflow_count")
        .selectExpr(
            *TRIGGER_KEY,
            "explode(workflows) AS workflow",
            "runtime_state",
            "workflow_count",
        )
    )


def trigger_parameters(templates: DataFrame) -> DataFrame:
    """Return trigger parameters with the type and default of the root parameter each references."""
    parameter_struct = json.read(
        "declaration",
        parameter_name="member.key",
        parameter_type=json.scalar_at("type"),
        default_value=json.scalar_at("defaultValue"),
    )
    parameter = let(
        "declaration", referred_parameter(json.scalar("member.value")), parameter_struct
    )
    passed_parameters = json.read_field("node", json.members_at("parameters"))

    def dedup_key_expr(item: str) -> str:
        fields = ("parameter_name", "parameter_type", "default_value")
        return f"array({', '.join(fold(f'{item}.{field}') for field in fields)})"

    parameters = WORKFLOW_REFERENCES.then(
        lambda nodes: flat_map(
            nodes, "node", f"transform({passed_parameters}, member -> {parameter})"
        )
    ).then(lambda items: distinct_by(items, dedup_key_expr))
    return (
        _read_triggers(
            with_root_parameters(templates), runtime_state=STATE, passed=parameters
        )
        .selectExpr("*", "bigint(size(passed)) AS parameter_count")
        .selectExpr(*TRIGGER_KEY, "inline(passed)", "runtime_state", "parameter_count")
    )


def trigger_times(templates: DataFrame) -> DataFrame:
    """Return each trigger's schedule as numbered times of day."""
    return explode_times_of_day(extract_schedules(templates))


def extract_schedules(templates: DataFrame) -> DataFrame:
    """Return one row per trigger with its schedule's ``hours`` and ``minutes`` JSON nodes."""
    return _read_triggers(
        templates,
        runtime_state=STATE,
        trigger_type=TYPE,
        workflow_count=started_workflows().then(lambda names: f"bigint(size({names}))"),
        hours=json.elements_at(f"{SETTINGS_PATH}.recurrence.schedule.hours"),
        minutes=json.elements_at(f"{SETTINGS_PATH}.recurrence.schedule.minutes"),
        **_recurrence_fields(),
    )


def explode_times_of_day(trigger_schedules: DataFrame) -> DataFrame:
    """Explode :func:`extract_schedules` output into one row per time, skipping invalid entries."""
    return (
        trigger_schedules.selectExpr(
            "*", unpack(struct(times=f"sort_array({clock_times()})"))
        )
        .selectExpr("*", "bigint(size(times)) AS time_count")
        .selectExpr(
            "* EXCEPT (times)", "posexplode(times) AS (position, schedule_time)"
        )
        .selectExpr(
            *TRIGGER_KEY,
            "position + 1 AS time_no",
            "schedule_time",
            "time_count",
            "runtime_state",
            "trigger_type",
            *_recurrence_fields(),
        )
    )


def find_invalid_schedule_entries(trigger_schedules: DataFrame) -> DataFrame:
    """Return the entries from :func:`extract_schedules` that are not a valid hour or minute."""
    entries = [
        f"""transform({unit}, (node, i) -> named_struct(
            'unit', '{unit}', 'position', i, 'entry', {json.value("node")},
            'is_usable', {_is_in_range(json.to_int(json.scalar("node")), unit)}))"""
        for unit in _MAX_VALUE_BY_UNIT
    ]
    return (
        trigger_schedules.selectExpr(
            *TRIGGER_KEY, f"inline(concat({', '.join(entries)}))"
        )
        .filter("is_usable IS NOT TRUE")
        .drop("is_usable")
    )


def schedule_load(templates: DataFrame) -> DataFrame:
    """Count started triggers, their factories and workflow starts by time zone and time of day."""
    agg_exprs = alias_expressions(
        trigger_count="count(*)",
        factory_count="count(DISTINCT template_id)",
        workflow_starts="sum(workflow_count)",
    )
    return (
        extract_schedules(templates)
        .filter(matches("runtime_state", STARTED))
        .selectExpr(
            "template_id",
            "workflow_count",
            *fold_columns("time_zone"),
            f"explode(array_distinct({clock_times()})) AS schedule_time",
        )
        .groupBy("time_zone", "schedule_time")
        .agg(*map(F.expr, agg_exprs))
    )


def clock_times() -> str:
    """Build an expression for all HH:mm combinations in a row of :func:`extract_schedules`."""
    times_for_hour = f"transform({valid_unit_values('minutes')}, m -> format_string('%02d:%02d', h, m))"
    return flat_map(valid_unit_values("hours"), "h", times_for_hour)


def valid_unit_values(unit: str) -> str:
    """Build an expression for the in-range integers in the ``hours`` or ``minutes`` column."""
    numbers = f"transform({unit}, node -> {json.to_int(json.scalar('node'))})"
    return f"filter({numbers}, n -> {_is_in_range('n', unit)})"


def started_workflows() -> json.Field:
    """Read a trigger's workflows, deduplicated by normalized name, keeping the first spelling."""

    def distinct_names_expr(nodes: str) -> str:
        names = (
            f"transform({nodes}, node -> {json.read_field('node', STARTED_WORKFLOW)})"
        )
        return distinct_by(f"filter({names}, n -> n IS NOT NULL)", fold)

    return WORKFLOW_REFERENCES.then(distinct_names_expr)


def time_at(path: str) -> json.Field:
    """Parse the ISO timestamp at ``path``, rounded to milliseconds with no time zone conversion."""
    return json.scalar_at(path).then(
        lambda text: let(
            "parsed_time", parse_iso_time(text), round_to_millis("parsed_time")
        )
    )


def _read_triggers(templates: DataFrame, **fields: json.Field) -> DataFrame:
    return read_resources(templates, TRIGGERS, "trigger_name", **fields)


def _recurrence_fields() -> dict[str, json.Field]:
    return dict(
        frequency=json.scalar_at(f"{SETTINGS_PATH}.recurrence.frequency"),
        recurrence_interval=json.int_at(f"{SETTINGS_PATH}.recurrence.interval"),
        start_time=time_at(f"{SETTINGS_PATH}.recurrence.startTime"),
        time_zone=json.scalar_at(f"{SETTINGS_PATH}.recurrence.timeZone"),
    )


def _is_in_range(number: str, unit: str) -> str:
    return f"({number} >= 0 AND {number} <= {_MAX_VALUE_BY_UNIT[unit]})"
