"""Expand trigger schedules into UTC run times within a date window.

* Minute and hour recurrences run at fixed intervals from their start, regardless of clock changes.
  A schedule restricts them to its hours and minutes, and its minutes subdivide an hourly one.
* Day, week and month recurrences follow the local calendar and daylight saving time. Omitted
  schedule fields default to the start time, except that minutes without hours mean every hour.
* Tumbling window triggers fire at the end of each window.
* Triggers without a recurrence, such as file events, are excluded.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import flat_map
from templatelens.functions.sql import let, literals, alias_expressions, struct, unpack
from templatelens.functions.text import fold
from templatelens.functions.time_zones import zone_id
from templatelens.functions.times import from_micros, to_micros
from templatelens.templates import triggers
from templatelens.templates.documents import TRIGGERS, resources

# Export timestamps on or after this date are treated as placeholders.
MIN_PLACEHOLDER_DATE = date(2100, 1, 1)

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

_WEEK_DAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_FREQUENCIES = ("minute", "hour", "day", "week", "month")

_TRIGGER_COLUMNS = (
    "factory_id",
    "trigger_name",
    "runtime_state",
    "workflow_count",
    "frequency",
    "time_zone",
)


def build_run_calendar(
    current_templates: DataFrame,
    start_date: date | None,
    num_days: int,
    exported_before: date = MIN_PLACEHOLDER_DATE,
) -> DataFrame:
    """Return one row per trigger run in the ``num_days`` UTC days beginning on ``start_date``.

    If ``start_date`` is None, the window starts the day after the latest export in
    ``current_templates`` made before ``exported_before``. A missing or unparseable start time
    defaults to midnight on the export date and is flagged in ``note``. Every recurring trigger is
    included, even if stopped. One that has no run in the window or cannot be expanded gets a
    single row with a null run time and the reason.
    """
    if start_date is None:
        exports = current_templates.filter(f"exported_at < DATE '{exported_before}'")
        start_date = (
            exports.selectExpr("date(max(exported_at)) + 1").first()[0]
            or exported_before
        )
    if not 1 <= num_days < (date.max - start_date).days:
        raise ValueError(
            f"a calendar of {num_days} days from {start_date} is not possible"
        )
    end_date = start_date + timedelta(num_days)
    window_start, window_end = (
        _midnight_micros(f"DATE '{day}'") for day in (start_date, end_date)
    )
    is_in_range = f"run >= greatest(first_run, {window_start}) AND run < least(last_run + 1, {window_end})"
    # Pad the range by a day on each side, since the local date can differ from the UTC date.
    candidate_days = f"sequence(DATE '{start_date}' - 1, DATE '{end_date}')"
    daily_runs = (
        f"IF(frequency IN ('minute', 'hour'), {_interval_runs()}, {_calendar_runs()})"
    )
    runs = (
        f"filter({flat_map(candidate_days, 'day', daily_runs)}, run -> {is_in_range})"
    )
    note = f"""CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN run IS NOT NULL THEN IF(start_is_assumed, 'start time assumed', NULL)
        WHEN last_run < {window_start} THEN 'ended before the window'
        WHEN first_run >= {window_end} THEN 'starts after the window'
        ELSE 'no run in the window' END"""
    return (
        _parse_recurrences(current_templates)
        .selectExpr("*", f"explode_outer(IF(problem IS NULL, {runs}, NULL)) AS run")
        .selectExpr(
            *_TRIGGER_COLUMNS,
            *alias_expressions(
                run_at_utc=from_micros("run"),
                run_at_local=_to_local_time("run"),
                note=note,
            ),
        )
    )


def _parse_recurrences(current_templates: DataFrame) -> DataFrame:
    """Return one row per trigger that has a frequency, with typed settings and defaults applied."""
    trigger_fields = json.read(
        "resource",
        runtime_state=triggers.STATE,
        workflows=triggers.started_workflows(),
        single_workflow=json.scalar_at(
            "properties.pipeline.pipelineReference.referenceName"
        ),
        settings=json.node_at(triggers.SETTINGS_PATH),
        recurrence=json.node_at(f"{triggers.SETTINGS_PATH}.recurrence"),
    )
    occurrence = json.read(
        "node",
        week_day=json.scalar_at("day").then(_week_day_index),
        nth=json.int_at("occurrence"),
    )
    recurrence_fields = json.read(
        "coalesce(recurrence, settings)",
        frequency=json.scalar_at("frequency").then(fold),
        every=json.scalar_at("interval").then(
            lambda text: json.to_int(f"coalesce({text}, '1')")
        ),
        given_start=triggers.time_at("startTime"),
        end_time=triggers.time_at("endTime"),
        time_zone=json.scalar_at("timeZone").then(
            lambda name: f"coalesce({name}, 'UTC')"
        ),
        hours=json.elements_at("schedule.hours"),
        minutes=json.elements_at("schedule.minutes"),
        week_days=_transform_elements(
            "schedule.weekDays", _week_day_index(json.scalar("node"))
        ),
        month_days=_transform_elements(
            "schedule.monthDays", json.to_int(json.scalar("node"))
        ),
        occurrences=_transform_elements("schedule.monthlyOccurrences", occurrence),
    )
    derived_fields = struct(
        workflow_count="bigint(size(workflows) + IF(single_workflow IS NULL, 0, 1))",
        start_is_assumed="given_start IS NULL",
        start_time="coalesce(given_start, CAST(date(exported_at) AS TIMESTAMP_NTZ))",
        zone=zone_id(current_templates.sparkSession, "time_zone"),
        at_hours=triggers.valid_unit_values("hours"),
        at_minutes=triggers.valid_unit_values("minutes"),
    )
    problem = f"""CASE
        WHEN frequency NOT IN ({literals(_FREQUENCIES)}) THEN 'unknown frequency'
        WHEN every IS NULL OR every < 1 THEN 'unusable interval'
        WHEN zone IS NULL THEN 'unknown time zone'
        WHEN size(hours) > 0 AND size(at_hours) = 0 THEN 'no usable hour'
        WHEN size(minutes) > 0 AND size(at_minutes) = 0 THEN 'no usable minute'
        END"""
    # A tumbling window trigger has no recurrence object and does not fire at its start time.
    first_run = f"{_to_utc_micros('start_time')} + IF(recurrence IS NULL, 1, 0)"
    return (
        resources(current_templates, TRIGGERS)
        .selectExpr(
            "factory_id",
            "exported_at",
            "resource_name AS trigger_name",
            unpack(trigger_fields),
        )
        .selectExpr("*", unpack(recurrence_fields))
        .filter("frequency IS NOT NULL")
        .selectExpr("*", unpack(derived_fields))
        .selectExpr(
            "*",
            *alias_expressions(
                problem=problem,
                first_run=first_run,
                last_run=_to_utc_micros("end_time"),
            ),
        )
    )


def _interval_runs() -> str:
    """Return SQL for minute or hour recurrence runs whose periods start on the UTC ``day``."""
    interval_micros = (
        f"every * IF(frequency = 'hour', {_MICROS_PER_HOUR}L, {_MICROS_PER_MINUTE}L)"
    )
    first_tick = f"{_midnight_micros('day')} + pmod({_to_utc_micros('start_time')} - {_midnight_micros('day')}, {interval_micros})"
    day_end = f"{_midnight_micros('day')} + {_MICROS_PER_DAY - 1}"
    ticks = let(
        "tick",
        first_tick,
        f"IF(tick <= {day_end}, sequence(tick, {day_end}, {interval_micros}), array())",
    )
    hour_start = f"tick - pmod({to_micros(_to_local_time('tick'))}, {_MICROS_PER_HOUR})"
    runs_in_hour = f"transform(array_distinct(at_minutes), m -> {hour_start} + m * {_MICROS_PER_MINUTE}L)"
    expanded_ticks = flat_map("ticks", "tick", runs_in_hour)
    is_scheduled = " AND ".join(
        f"(size(at_{unit}s) = 0 OR array_contains(at_{unit}s, {unit}({_to_local_time('tick')})))"
        for unit in ("hour", "minute")
    )
    runs = f"IF(frequency = 'hour' AND size(at_minutes) > 0, {expanded_ticks}, ticks)"
    return let("ticks", ticks, f"filter({runs}, tick -> {is_scheduled})")


def _calendar_runs() -> str:
    """Return SQL for the runs of a day, week or month recurrence on the local ``day``."""
    start_date = "date(start_time)"
    days_until_month_end = "datediff(last_day(day), day)"
    elapsed_weeks = f"(datediff(day, {start_date}) + weekday({start_date})) DIV 7"
    elapsed_months = (
        f"(12 * (year(day) - year({start_date})) + month(day) - month({start_date}))"
    )
    is_occurrence = f"""o.week_day = weekday(day)
        AND (o.nth IS NULL OR o.nth IN ((day(day) + 6) DIV 7, -1 - {days_until_month_end} DIV 7))"""
    is_due = f"""CASE frequency
        WHEN 'day' THEN datediff(day, {start_date}) % every = 0
        WHEN 'week' THEN {elapsed_weeks} % every = 0 AND IF(size(week_days) = 0,
            weekday(day) = weekday({start_date}),
            array_contains(week_days, weekday(day)))
        ELSE {elapsed_months} % every = 0 AND IF(size(month_days) + size(occurrences) = 0,
            day(day) = day({start_date}),
            arrays_overlap(month_days, array(day(day), -1 - {days_until_month_end}))
                OR exists(occurrences, o -> {is_occurrence}))
        END"""
    hours = "IF(size(at_hours) > 0, at_hours, sequence(0, 23))"
    minutes = "IF(size(at_minutes) > 0, at_minutes, array(minute(start_time)))"
    scheduled_times = flat_map(
        hours,
        "h",
        f"transform({minutes}, m -> h * {_MICROS_PER_HOUR}L + m * {_MICROS_PER_MINUTE}L)",
    )
    times_of_day = f"""IF(size(at_hours) + size(at_minutes) > 0,
        {scheduled_times}, array(pmod({to_micros("start_time")}, {_MICROS_PER_DAY})))"""
    run = _to_utc_micros(from_micros(f"{_midnight_micros('day')} + time_of_day"))
    return f"IF({is_due}, array_distinct(transform({times_of_day}, time_of_day -> {run})), array())"


def _transform_elements(path: str, element_expr: str) -> json.Field:
    return json.elements_at(path).then(
        lambda nodes: f"transform({nodes}, node -> {element_expr})"
    )


def _week_day_index(name: str) -> str:
    return f"int(array_position(array({literals(_WEEK_DAYS)}), {fold(name)})) - 1"


def _midnight_micros(day: str) -> str:
    return f"unix_date({day}) * {_MICROS_PER_DAY}L"


def _to_utc_micros(local_time: str) -> str:
    return to_micros(f"convert_timezone(zone, 'UTC', {local_time})")


def _to_local_time(micros: str) -> str:
    return f"convert_timezone('UTC', zone, {from_micros(micros)})"
