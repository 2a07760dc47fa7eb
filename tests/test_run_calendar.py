"""Test trigger run times against a minute-by-minute reference simulation."""

from calendar import monthrange
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from templatelens.functions.time_zones import WINDOWS_ZONES, zone_id
from templatelens.plans.factory_analysis import trigger_run_calendar
from tests.builders import resource, make_submission, write_tables
from tests.models import factories
from tests.models.values import group_by, scalar

# The window covers two month ends and the start of European daylight saving time.
FIRST_DAY, DAYS = date(2024, 2, 27), 36
START = datetime(2024, 1, 31, 6, 10)
BERLIN = ZoneInfo("Europe/Berlin")


def minutes_since_start(time):
    return (time.timestamp() - START.replace(tzinfo=BERLIN).timestamp()) / 60


def days_since_start(time):
    return (time.date() - START.date()).days


def format_time(time):
    return time.strftime("%H:%M")


def days_until_month_end(time):
    return monthrange(time.year, time.month)[1] - time.day


# Each case pairs a recurrence with a predicate that matches its local run times.
CASES = {
    "every 45 minutes": (
        ("Minute", 45, {}),
        lambda t: minutes_since_start(t) % 45 == 0,
    ),
    "every 5 hours": (("Hour", "5", {}), lambda t: minutes_since_start(t) % 300 == 0),
    "minutes of every other hour": (
        ("Hour", 2, {"minutes": [5, 50, 50]}),
        lambda t: t.minute in (5, 50) and (minutes_since_start(t) + 10) // 60 % 2 == 0,
    ),
    "minutes within some hours": (
        ("minute ", 20, {"hours": [9, 17]}),
        lambda t: t.hour in (9, 17) and minutes_since_start(t) % 20 == 0,
    ),
    "every third day": (
        ("Day", 3, {}),
        lambda t: days_since_start(t) % 3 == 0 and format_time(t) == "06:10",
    ),
    "daily times": (
        ("Day", 1, {"hours": [0, 23, 24], "minutes": [0, 30]}),
        lambda t: t.hour in (0, 23) and t.minute in (0, 30),
    ),
    "minutes alone": (("Day", 1, {"minutes": [15]}), lambda t: t.minute == 15),
    "hours alone": (("Day", 1, {"hours": [8]}), lambda t: format_time(t) == "08:10"),
    "weekly": (
        ("Week", 1, {}),
        lambda t: t.weekday() == 2 and format_time(t) == "06:10",
    ),
    "fortnightly": (
        ("Week", 2, {"weekDays": ["Monday", "saturday"]}),
        lambda t: t.isocalendar().week % 2 == 1
        and t.weekday() in (0, 5)
        and format_time(t) == "06:10",
    ),
    "monthly on the 31st": (
        ("Month", 1, {}),
        lambda t: t.day == 31 and format_time(t) == "06:10",
    ),
    "first and last day": (
        ("Month", 1, {"monthDays": [1, -1]}),
        lambda t: (t.day == 1 or days_until_month_end(t) == 0)
        and format_time(t) == "06:10",
    ),
    "second Friday and last Monday of odd months": (
        (
            "Month",
            2,
            {
                "monthlyOccurrences": [
                    {"day": "Friday", "occurrence": 2},
                    {"day": "Monday", "occurrence": -1},
                ]
            },
        ),
        lambda t: (t.month, t.day) in ((3, 8), (3, 25)) and format_time(t) == "06:10",
    ),
}


def trigger(name, frequency, interval=1, schedule=None, **changes):
    recurrence = {
        "frequency": frequency,
        "interval": interval,
        "schedule": schedule,
        "startTime": START.isoformat(),
        "timeZone": "W. Europe Standard Time",
    }
    return resource(
        "triggers", name, typeProperties={"recurrence": recurrence | changes}
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    time_bounds = {
        "startTime": "2024-03-01T00:00:00Z",
        "endTime": "2024-03-03T00:00:00Z",
    }
    template = make_submission(
        1,
        *(trigger(name, *recurrence) for name, (recurrence, _) in CASES.items()),
        trigger("bounded", "Day", timeZone="UTC", **time_bounds),
        trigger("in the gap", "Day", 1, {"hours": [2, 3], "minutes": [30]}),
        trigger(
            "no start", "Week", 3, startTime="soon", timeZone="Tokyo Standard Time"
        ),
        trigger("no run in the window", "Month", 6),
        trigger("ended before the window", "Day", endTime="2024-02-01T00:00:00"),
        trigger("starts after the window", "Hour", startTime="9999-12-31T23:00:00"),
        trigger("unknown frequency", "Fortnight"),
        trigger("unusable interval", "Day", 0),
        trigger("unknown time zone", "Day", timeZone="Ship Time"),
        trigger("no usable hour", "Day", 1, {"hours": [24]}),
        resource(
            "triggers",
            "window",
            typeProperties=dict(frequency="Hour", interval=24, **time_bounds),
        ),
        resource("triggers", "on file", typeProperties={"events": ["created"]}),
    )
    input_dir = write_tables(
        tmp_path_factory.mktemp("triggers"), factory_templates=[template]
    )
    calendar_df = trigger_run_calendar(spark, input_dir, FIRST_DAY, DAYS).orderBy(
        "run_at_utc"
    )
    return group_by(calendar_df.collect(), lambda run: run.trigger_name)


@pytest.mark.parametrize("name", CASES)
def test_recurrence_matches_simulation(runs, name):
    window_start = datetime.combine(FIRST_DAY, datetime.min.time(), UTC)
    candidate_times = (
        window_start + timedelta(minutes=minute) for minute in range(DAYS * 24 * 60)
    )
    expected = [
        (time.replace(tzinfo=None), time.astimezone(BERLIN).replace(tzinfo=None))
        for time in candidate_times
        if CASES[name][1](time.astimezone(BERLIN))
    ]
    assert expected
    assert [(run.run_at_utc, run.run_at_local) for run in runs[name]] == expected


def test_schedule_bounds_are_inclusive_and_tumbling_window_fires_at_end(runs):
    assert [run.run_at_utc.day for run in runs["bounded"]] == [1, 2, 3]
    assert [run.run_at_utc.day for run in runs["window"]] == [2, 3]


def test_dst_gap_does_not_duplicate_runs(runs):
    dst_day_runs = [
        run for run in runs["in the gap"] if run.run_at_utc.date() == date(2024, 3, 31)
    ]
    assert [run.run_at_local for run in dst_day_runs] == [datetime(2024, 3, 31, 3, 30)]


def test_invalid_start_time_uses_default_and_adds_note(runs):
    assert [(run.run_at_utc, run.note) for run in runs["no start"]] == [
        (datetime(2024, 2, 29, 15), "start time assumed"),
        (datetime(2024, 3, 21, 15), "start time assumed"),
    ]


@pytest.mark.parametrize(
    "problem",
    [
        *(
            "unknown frequency",
            "unusable interval",
            "unknown time zone",
            "no usable hour",
        ),
        *("no run in the window", "ended before the window", "starts after the window"),
    ],
)
def test_recurrence_without_runs_reports_reason(runs, problem):
    assert [(run.run_at_utc, run.note) for run in runs[problem]] == [(None, problem)]


def test_event_triggers_are_excluded(runs):
    assert "on file" not in runs


def test_spark_supports_all_mapped_time_zones(spark):
    zone_names = [
        *WINDOWS_ZONES,
        "UTC-11",
        "utc+12 ",
        "Europe/Amsterdam",
        "america/argentina/jujuy",
    ]
    assert "Central Standard Time (Mexico)" in zone_names
    to_utc_expr = (
        f"convert_timezone({zone_id(spark, 'name')}, 'UTC', TIMESTAMP_NTZ '2024-01-01')"
    )
    converted_df = spark.createDataFrame(
        [(name,) for name in zone_names], "name string"
    ).selectExpr(to_utc_expr)
    assert all(time for (time,) in converted_df.collect())


def test_default_window_is_week_after_latest_export(spark, data):
    rows = trigger_run_calendar(spark, data.path).collect()
    latest_export_date = max(
        t.exported_at for t in factories.current(data.templates)
    ).date()
    day_offsets = {
        (run.run_at_utc.date() - latest_export_date).days
        for run in rows
        if run.run_at_utc
    }
    assert day_offsets <= set(range(1, 8))
    assert len(
        {(run.factory_id, run.trigger_name, run.run_at_utc) for run in rows}
    ) == len(rows)
    recurring_triggers = {
        (t.factory, trigger_resource.name)
        for t in factories.current(data.templates)
        for trigger_resource in t.of_kind("triggers")
        if scalar(trigger_resource.settings, "recurrence.frequency") is not None
    }
    assert recurring_triggers <= {(run.factory_id, run.trigger_name) for run in rows}


def test_default_window_ignores_rejected_and_future_exports(spark, tmp_path):
    exports = [
        make_submission(1, trigger("daily", "Day")),
        make_submission(2, body=None, exported_at=datetime(2024, 9, 1)),
        make_submission(3, factory_id=2, exported_at=datetime(9999, 12, 31)),
    ]
    input_dir = write_tables(tmp_path, factory_templates=exports)
    calendar_df = trigger_run_calendar(spark, input_dir, days=1)
    assert [run.run_at_utc for run in calendar_df.collect()] == [
        datetime(2024, 3, 2, 5, 10)
    ]
