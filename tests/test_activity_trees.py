"""Tests for dependency-based activity scheduling and tree diffs between workflow versions."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from templatelens.operators.critical_paths import Task, compute_schedule
from templatelens.operators.tree_edits import shortest_script
from tests.builders import activity, resource, make_submission, write_tables
from tests.comparing import JOBS, assert_same_rows, collect_rows
from tests.models import activity_trees

CONDITIONS = ["Failed", "Skipped"]


def make_activity(
    name, timeout=None, *dependencies, retry=None, pause=None, **properties
):
    return activity(name, "Any", **properties) | {
        "policy": {"timeout": timeout, "retry": retry, "retryIntervalInSeconds": pause},
        "dependsOn": [
            {"activity": name, "dependencyConditions": CONDITIONS}
            for name in dependencies
        ],
    }


def make_template(template_id, **workflows):
    pipelines = (
        resource("pipelines", name, activities=steps)
        for name, steps in workflows.items()
    )
    return make_submission(template_id, *pipelines)


@pytest.mark.parametrize("job", ["activity_critical_path", "activity_tree_edits"])
def test_jobs_match_reference_model(spark, data, job):
    assert_same_rows(
        JOBS[job](spark, data.path), getattr(activity_trees, job)(data.templates)
    )


def test_nested_schedule_matches_hand_computed_values(spark, tmp_path, store):
    cases = [
        {
            "activities": [
                make_activity("x", "00:00:05"),
                make_activity("y", "00:00:07", "X "),
            ]
        },
        {"activities": [make_activity("z", "00:00:01", "x")]},
    ]
    template = make_template(
        1,
        plan=[
            make_activity("end", "1.00:00:00", "switch", "twin", "twin"),
            make_activity("twin", "00:00:10", retry="2", pause=30),
            make_activity("TWIN", "24:00:00", retry=-1, pause=30),
            make_activity(
                "switch", "9.00:00:00", "first", cases=cases, defaultActivities=[None]
            ),
            make_activity("first", "00:01:00"),
        ],
        loops=[
            make_activity(name, None, *deps)
            for name, deps in zip("abcd", ["a", "a", "bd", "c"])
        ],
        endless=[make_activity("e", f"{10**15}.00:00:00")],
    )
    folder = write_tables(tmp_path, factory_templates=[template])
    assert_same_rows(
        JOBS["activity_critical_path"](spark, folder, store.folder).drop("factory_id"),
        [
            ("plan", 1, "end", 3, 86_400, 90, 0, False),
            ("plan", 2, "twin", 0, 90, 0, 0, False),
            ("plan", 3, "TWIN", 0, 0, 0, 90, False),
            ("plan", 4, "switch", 1, 12, 60, 18, False),
            ("plan", 5, "x", 0, 5, 60, 18, False),
            ("plan", 6, "y", 1, 7, 65, 18, False),
            ("plan", 7, "z", 0, 1, 60, 29, False),
            ("plan", 8, "", 0, 0, 60, 30, False),
            ("plan", 9, "first", 0, 60, 0, 18, False),
            ("loops", 1, "a", 1, None, None, None, True),
            ("loops", 2, "b", 1, None, None, None, False),
            ("loops", 3, "c", 2, None, None, None, True),
            ("loops", 4, "d", 1, None, None, None, True),
            ("endless", 1, "e", 0, None, None, None, False),
        ],
    )
    dependencies_df = store.table("activity_dependencies").read()
    assert dependencies_df.count() == 11
    dangling = (1, "plan", 7, "z", 1, "x", CONDITIONS, True)
    assert collect_rows(dependencies_df.filter("is_dangling")) == [dangling]


def test_schedules_long_chains_and_duplicate_names_in_linear_time():
    chain = [Task(1, 0, str(n), [str(n + 1)], 1) for n in range(30_000)]
    assert compute_schedule(chain)[0] == (1, 1, 29_999, 0, False)
    duplicate_tasks = [Task(1, 0, "a", [], 2), Task(1, 0, "b", ["a"], 3)] * 15_000
    assert compute_schedule(duplicate_tasks)[1] == (15_000, 3, 2, 0, False)


def test_single_tree_change_produces_one_edit(spark, tmp_path, store):
    a, b, c = (activity(name, "Wait", seconds=1.5, note="🚢 [7]") for name in "abc")

    def make_switch(*children, value="7"):
        return activity(
            "s", "Switch", on=8, cases=[{"value": value, "activities": children}, None]
        )

    versions = {
        "inserted": ([b, c], [a, b, c]),
        "wrapped": ([a, b, c], [a, activity("loop", "ForEach", activities=[b, c])]),
        "emptied": ([make_switch(a)], [make_switch()]),
        "retyped": ([make_switch(a)], [make_switch(a, value=7)]),
        "moved": [
            [
                activity(
                    "if",
                    "IfCondition",
                    ifTrueActivities=if_true,
                    ifFalseActivities=if_false,
                )
            ]
            for if_true, if_false in (([a], []), ([], [a]))
        ],
        "same": ([make_switch(a, b)], [make_switch(a, b)]),
    }
    old, new = ({name: pair[n] for name, pair in versions.items()} for n in (0, 1))
    exports = [make_template(1, **old, Gone=[a]), make_template(2, **new)]
    folder = write_tables(tmp_path, factory_templates=exports)
    summary_df = JOBS["activity_tree_edits"](spark, folder, store.folder)
    assert {row.edit_count for row in summary_df.collect()} == {1}
    edits_df = store.table("activity_edits").read()
    assert_same_rows(
        edits_df.select("workflow", *edits_df.columns[6:]),
        [
            ("inserted", "inserted", None, None, None, "a", 1, "1"),
            ("wrapped", "inserted", None, None, None, "loop", 2, "2"),
            ("emptied", "deleted", "a", 2, "1.1", None, None, None),
            ("retyped", "changed", "s", 1, "1", "s", 1, "1"),
            ("moved", "changed", "a", 2, "1.1", "a", 2, "1.1"),
            ("gone", "deleted", "a", 1, "1", None, None, None),
        ],
    )


def as_nodes(steps):
    depths = accumulate(
        (delta for delta, _ in steps), lambda d, delta: max(d + delta, 1), initial=0
    )
    return [(depth, label) for depth, (_, label) in zip(list(depths)[1:], steps)]


def to_forest(nodes):
    roots = [n for n, (depth, _) in enumerate(nodes) if depth == nodes[0][0]]
    ends = [*roots[1:], len(nodes)]
    return tuple(
        (nodes[n][1], to_forest(nodes[n + 1 : end])) for n, end in zip(roots, ends)
    )


FORESTS = st.lists(
    st.tuples(st.integers(-2, 1), st.sampled_from("abc")), max_size=11
).map(as_nodes)


@settings(deadline=None, database=None, max_examples=500)
@given(FORESTS, FORESTS)
def test_edit_script_length_matches_recursive_edit_distance(left, right):
    script = shortest_script(left, right)
    counts = len(script), sum(left_index is None for left_index, _ in script)
    assert counts == activity_trees.edit_distance(to_forest(left), to_forest(right))


def test_aligns_wide_and_deep_trees():
    wide = [(1, n) for n in range(2000)]
    assert shortest_script(wide, wide[:700] + wide[701:]) == [(700, None)]
    deep = [(n + 1, n) for n in range(500)]
    assert shortest_script(deep, [*deep[:9], (10, "new"), *deep[10:]]) == [(9, 9)]
