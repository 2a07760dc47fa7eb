"""Streaming queries over submitted templates. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import alias_expressions
from templatelens.session import stage, staging
from templatelens.sources.tables import repartition_if_few_splits
from templatelens.streaming.runner import StreamRunner, await_all
from templatelens.templates.documents import parse_templates, with_resource_arrays
from templatelens.templates.inventory import resource_list


def import_resources(submissions: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append the resources of sound templates to ``resources`` and return it when the query ends.

    Other templates are written to ``quarantined_templates`` with the rejection reason. Each batch
    is parsed once and staged with a single copy of each JSON text, which tasks then read in splits
    of bounded size.
    """
    resources = runner.store.table("resources")
    quarantine = runner.store.table("quarantined_templates")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = ("template_id", "factory_id", "exported_at")
        payload_exprs = alias_expressions(
            resource_texts="IF(is_sound, resource_texts, NULL)",
            document="IF(is_sound, NULL, document)",
            reason="problem",
        )
        parsed_df = parse_templates(repartition_if_few_splits(batch_df, "template_id"))
        with staging(runner.store.spark):
            staged_df = stage(
                parsed_df.selectExpr(*metadata_columns, "is_sound", *payload_exprs)
            )
            resources.append(
                resource_list(with_resource_arrays(staged_df.filter("is_sound"))),
                batch_id,
            )
            rejected_df = staged_df.filter("NOT is_sound").select(
                *metadata_columns, "document", "reason"
            )
            quarantine.append(rejected_df, batch_id)

    await_all(runner.start("resources", submissions, write_batch))
    return resources.read()


def track_latest(submissions: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert one row per factory into ``latest_templates`` and return it when the query ends.

    *Latest* is the valid template with the highest id; *current* is the sound one with the highest
    id. The streaming state is a few numbers per factory, and each task partially aggregates its
    submissions before the shuffle.
    """
    valid_id = "IF(is_valid, template_id, NULL)"
    agg_exprs = alias_expressions(
        submitted_count="count(*)",
        rejected_count="count_if(NOT is_valid)",
        latest_template_id=f"max({valid_id})",
        latest_exported_at=f"max_by(exported_at, {valid_id})",
        latest_json_length=f"max_by(bigint(length(document)), {valid_id})",
        current_template_id="max(IF(is_sound, template_id, NULL))",
    )
    latest_df = (
        parse_templates(submissions).groupBy("factory_id").agg(*map(F.expr, agg_exprs))
    )
    table = runner.store.keyed_table("latest_templates", ["factory_id"])
    await_all(runner.start("latest_templates", latest_df, table.upsert))
    return table.read()
