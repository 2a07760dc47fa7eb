"""Physical plan properties required to run at scale."""

import re

import pytest

from templatelens.cli import discover_jobs
from templatelens.sources.tables import read_table
from templatelens.templates import activities, dataflows, lineage, triggers
from templatelens.templates.documents import current_templates, sound_templates
from templatelens.templates.shredded import TABLES, stage_for_shredding

TABLES_REQUIRING_SHUFFLE = {
    "activity_references",
    "procedure_calls",
    "dependency_lists",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def templates(spark, sample):
    return sound_templates(read_table(spark, sample.path, "factory_templates"))


@pytest.fixture(scope="module")
def staged(templates):
    return stage_for_shredding(templates)


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_shredding_uses_single_scan_without_python_udfs(templates, plan_of, table):
    plan = plan_of(table.build(templates))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == (table.name in TABLES_REQUIRING_SHUFFLE)
    assert not re.search("Join|Python|Filter .*(from_json|regexp_replace)", plan)


@pytest.mark.parametrize(
    ("build", "columns"),
    [
        (activities.activity_policies, {"trees"}),
        (triggers.trigger_parameters, {"parameters", "resources_triggers"}),
        (dataflows.dataflow_steps, {"resources_datasets", "resources_dataflows"}),
    ],
)
def test_staged_template_scan_prunes_unused_columns(staged, plan_of, build, columns):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(build(staged))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {"template_id", *columns}


def test_lineage_does_not_reparse_documents(spark, sample, plan_of):
    current_df = current_templates(read_table(spark, sample.path, "factory_templates"))
    dataflow_lineage = lineage.dataflow_lineage(lineage.make_table_loader(current_df))
    for report in (dataflow_lineage, lineage.copy_lineage(current_df)):
        assert "body#" not in plan_of(report)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("reload_ranges", "text_cells"),
        ("duplicate_row_keys", "_cells"),
        ("approx_date_quantiles", "text_cells"),
        ("learn_load_trends", "_cells"),
        ("stale_row_counts", "_cells"),
    ],
)
def test_jobs_prune_unused_cell_columns_and_avoid_cross_joins(
    spark, sample, plan_of, job, unread
):
    plan = plan_of(discover_jobs()[job](spark, sample.path))
    assert not re.search(f"{unread}|CartesianProduct|NestedLoop|SinglePartition", plan)
