"""Import submitted templates: validate, register, shred, and record the outcome."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame

from templatelens.functions.sql import alias_expressions
from templatelens.session import run_concurrently, stage
from templatelens.sources.store import Store, Table
from templatelens.sources.tables import rebalance_partitions
from templatelens.sources.template_files import read_template_files
from templatelens.templates.archive import SnapshotSelection, SnapshotArchive
from templatelens.templates.documents import (
    DATASETS,
    TRIGGERS,
    WORKFLOWS,
    get_latest_per_factory,
    of_kind,
    parse_templates,
)
from templatelens.templates.shredded import stage_for_shredding

_TEMPLATES_PER_TASK = 2000
_SUBMISSION_COLUMNS = ("template_id", "factory_id", "description")
_COUNTED_ARRAYS = {
    "resource_count": "resource_texts",
    "workflow_count": of_kind(WORKFLOWS),
    "dataset_count": of_kind(DATASETS),
    "trigger_count": of_kind(TRIGGERS),
}


class TemplateImporter:
    """Imports templates into a store and provides read access to the results.

    A template counts as processed once it is in ``quarantine`` or has an outcome, and outcomes are
    written only after the data they describe. A rerun, after an interruption or with new
    submissions, therefore processes only the remaining templates.
    """

    def __init__(self, store: Store):
        self.archive = SnapshotArchive(store)
        self.quarantine = store.table("quarantine")
        self.repeated_keys = store.keyed_table(
            "repeated_keys", ["template_id", "table_name", "row_key"]
        )
        self._spark = store.spark
        self._documents = store.table("registry/documents")
        self._outcomes = store.table("registry/outcomes")
        self._current = store.table("current_templates")

    def run(self, submissions: DataFrame | str) -> DataFrame:
        """Import a table of submissions or a folder of JSON files, and return :meth:`report`."""
        if isinstance(submissions, str):
            submissions = read_template_files(self._spark, submissions)
        started_at = _current_timestamp_literal()
        pending_df = _filter_new_templates(submissions, self.quarantine, self._outcomes)
        pending_df = rebalance_partitions(
            pending_df, "template_id", _TEMPLATES_PER_TASK
        )
        counts = {
            name: f"IF(is_sound, bigint(size({array_expr})), NULL)"
            for name, array_expr in _COUNTED_ARRAYS.items()
        }
        parsed_df = stage_for_shredding(
            parse_templates(pending_df).selectExpr("*", *alias_expressions(**counts))
        )
        valid_df = parsed_df.filter("is_valid")
        run_concurrently(
            self._spark,
            lambda: self._register(valid_df, started_at),
            lambda: self._reject(parsed_df.filter("NOT is_valid")),
        )
        load_id = self.archive.add(parsed_df.filter("is_sound"))
        self.repeated_keys.upsert(self.archive.repeated_keys(load_id))
        self._record_outcomes(valid_df)
        imported_df = self._outcomes.read().filter("status = 'imported'")
        self._current.replace(
            get_latest_per_factory(imported_df.select("factory_id", "template_id"))
        )
        return self.report()

    def registry(self) -> DataFrame:
        """Return each valid template with its document and outcome; ``status`` is null if pending.

        The two are stored separately so that recording an outcome never rewrites a document.
        Templates are imported in batches, so ``duration_sec`` covers the whole batch.
        """
        elapsed_ms = "greatest(unix_millis(ended_at) - unix_millis(started_at), 0)"
        duration = (
            f"IF(ended_at IS NULL, NULL, CAST({elapsed_ms} * 0.001 AS DECIMAL(20, 3)))"
        )
        return (
            self._documents.read()
            .join(self._outcomes.read(), ["template_id", "factory_id"], "left")
            .selectExpr("*", *alias_expressions(duration_sec=duration))
        )

    def report(self) -> DataFrame:
        """List all submissions to date as ``imported``, ``failed`` or ``rejected``, with errors."""
        rejected_df = self.quarantine.read().selectExpr(
            *_SUBMISSION_COLUMNS, "'rejected' AS status", "reason AS error_message"
        )
        return (
            self.registry()
            .select(
                *_SUBMISSION_COLUMNS,
                "status",
                "json_length",
                *_COUNTED_ARRAYS,
                "error_message",
                "duration_sec",
            )
            .unionByName(rejected_df, allowMissingColumns=True)
        )

    def current(self) -> SnapshotSelection:
        """Return the snapshot of each factory's latest successful import."""
        return self.archive.select(self._current.read())

    def current_table(self, name: str) -> DataFrame:
        """Return the named shredded table from the :meth:`current` snapshots."""
        return self.current().table(name)

    def _reject(self, invalid_df: DataFrame) -> None:
        self.quarantine.append(
            invalid_df.selectExpr(
                *_SUBMISSION_COLUMNS, "exported_at", "document", "problem AS reason"
            )
        )

    def _register(self, valid_df: DataFrame, started_at: str) -> None:
        self._documents.append(
            _filter_new_templates(valid_df, self._documents).selectExpr(
                *_SUBMISSION_COLUMNS,
                "exported_at",
                "document",
                *alias_expressions(
                    json_length="bigint(length(document))", started_at=started_at
                ),
            )
        )

    def _record_outcomes(self, valid_df: DataFrame) -> None:
        outcome_columns = alias_expressions(
            status="IF(is_sound, 'imported', 'failed')",
            error_message="problem",
            ended_at=_current_timestamp_literal(),
        )
        self._outcomes.append(
            valid_df.selectExpr(
                "template_id", "factory_id", *_COUNTED_ARRAYS, *outcome_columns
            )
        )


def _filter_new_templates(templates: DataFrame, *tables: Table) -> DataFrame:
    """Keep templates not in ``tables``, anti-joining only ids to avoid shuffling all documents."""
    existing_ids = [
        table.read().select("template_id") for table in tables if table.exists()
    ]
    if not existing_ids:
        return templates
    ids = templates.select("template_id")
    new_ids = ids.join(
        reduce(DataFrame.union, existing_ids), "template_id", "left_anti"
    )
    return templates.join(stage(new_ids), "template_id", "left_semi")


def _current_timestamp_literal() -> str:
    return f"TIMESTAMP_LTZ '{datetime.now(UTC).isoformat()}'"
