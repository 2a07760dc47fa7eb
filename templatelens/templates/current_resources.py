"""Maintain a table of each factory's current resources, supporting out-of-order loads."""

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.sources.store import Store
from templatelens.templates.documents import current_templates


class CurrentResources:
    """Persisted resources from each factory's latest sound template.

    Each factory is stored as a single row containing all its resources. Upserting the row inserts,
    updates and deletes resources in one step, and a factory with no resources still records the id
    of the template that removed them. A load writes only the factories it changes.
    """

    def __init__(self, store: Store):
        self._factories = store.keyed_table("current_resources", ["factory_id"])

    def merge(self, submissions: DataFrame) -> None:
        """Upsert a load, ignoring templates that are unsound or no newer than the stored one."""
        updates = current_templates(submissions)
        summary_expr = json.read(
            "r.resource",
            resource_kind="r.resource_kind",
            resource_name="r.resource_name",
            template_id="template_id",
            resource_pos="r.resource_pos",
            api_version=json.scalar_at("apiVersion"),
            resource_type=json.scalar_at("properties.type"),
        )
        if self._factories.exists():
            stored_ids = self._factories.read().selectExpr(
                "factory_id", "template_id AS stored_id"
            )
            updates = updates.join(stored_ids, "factory_id", "left").filter(
                "stored_id IS NULL OR template_id > stored_id"
            )
        self._factories.upsert(
            updates.selectExpr(
                "factory_id",
                "template_id",
                f"transform(resources, r -> {summary_expr}) AS resources",
            )
        )

    def read(self) -> DataFrame:
        """Return one row per stored resource."""
        return self._factories.read().selectExpr("factory_id", "inline(resources)")
