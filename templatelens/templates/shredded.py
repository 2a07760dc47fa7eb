"""The relational tables that a template is shredded into."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from templatelens.templates import (
    activities,
    connections,
    dataflows,
    embedded_code,
    parameters,
    triggers,
    workflows,
)
from templatelens.templates.documents import stage_by_kind


@dataclass(frozen=True)
class ShreddedTable:
    """A table built from parsed templates that passed validation, and its per-template key.

    Keys are unique under exact comparison. Each row depends on a single resource or root parameter,
    unless :attr:`looks_up` is true. Snapshot comparison relies on this.
    """

    build: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    @property
    def name(self) -> str:
        """The table name, taken from its builder function."""
        return self.build.__name__

    @property
    def looks_up(self) -> bool:
        """Whether rows also depend on root parameters or datasets referenced by their resource."""
        dataset_dependent_tables = ("activity_references", "dataflow_steps")
        return self.name in (
            *dataset_dependent_tables,
            "global_parameters",
            "trigger_parameters",
        )

    @property
    def is_bulky(self) -> bool:
        """Whether the table duplicates a large share of the raw document text."""
        return self.name in (
            "all_activities",
            "copy_attributes",
            "datasets",
            "linked_services",
        )


_TABLE_KEYS = {
    activities.activity_tree: "workflow activity_path",
    activities.activities_wide: "workflow l1_no l2_no l3_no",
    activities.all_activities: "workflow activity_no",
    activities.activity_references: "workflow activity direction reference_no",
    activities.activity_policies: "workflow activity",
    activities.foreach_loops: "workflow activity_no",
    activities.copy_attributes: "workflow activity attribute",
    embedded_code.lookup_queries: "workflow activity query_no",
    embedded_code.variable_assignments: "workflow activity assignment_no",
    embedded_code.sql_queries: "workflow activity query_no",
    embedded_code.procedure_parameters: "workflow activity is_lookup call_no parameter_no",
    embedded_code.procedure_calls: "workflow procedure_name call_no",
    parameters.template_parameters: "parameter_name",
    parameters.global_parameters: "resource_name parameter_name",
    connections.runtimes: "runtime dependency_kind dependency_name",
    connections.linked_services: "linked_service",
    connections.datasets: "dataset",
    dataflows.dataflow_steps: "dataflow step_type step_order",
    dataflows.dataflow_dependencies: "dataflow dependency_kind dependency_name",
    dataflows.dataflows: "dataflow",
    workflows.workflows: "workflow",
    workflows.workflow_parameters: "workflow parameter_name",
    workflows.workflow_dependencies: "workflow dependency_kind dependency_name",
    workflows.dependency_lists: "workflow dependency_kind",
    triggers.triggers: "trigger_name",
    triggers.trigger_details: "trigger_name workflow_pos",
    triggers.trigger_times: "trigger_name time_no",
    triggers.trigger_parameters: "trigger_name parameter_name parameter_type default_value",
    triggers.trigger_workflows: "trigger_name workflow",
}

TABLES = tuple(
    ShreddedTable(build, tuple(key.split())) for build, key in _TABLE_KEYS.items()
)


def stage_for_shredding(templates: DataFrame) -> DataFrame:
    """Stage parsed templates for building all :data:`TABLES`.

    Staging ensures that documents are parsed once, workflow data shared by several tables is
    extracted once, and each table reads only the columns for its own resource kinds.
    """
    enriched_templates = activities.with_searches(activities.with_trees(templates))
    return stage_by_kind(workflows.with_outlines(enriched_templates))
