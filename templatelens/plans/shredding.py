"""Jobs that each shred all importable templates into one table."""

from pyspark.sql import DataFrame, SparkSession

from templatelens.plans._inputs import read_valid_templates
from templatelens.session import stage
from templatelens.sources.store import Store
from templatelens.templates import (
    activities,
    connections,
    dataflows,
    embedded_code,
    parameters,
    triggers,
    workflows,
)


def shred_activity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each workflow's activities into parent and child rows, three levels deep."""
    return activities.activity_tree(read_valid_templates(spark, data_dir))


def shred_activities_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per workflow branch, with columns for each of its three levels."""
    return activities.activities_wide(read_valid_templates(spark, data_dir))


def shred_all_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all activities at any nesting depth, with their JSON."""
    return activities.all_activities(read_valid_templates(spark, data_dir))


def shred_activity_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets that activities read and write, with each dataset's connection."""
    return activities.activity_references(read_valid_templates(spark, data_dir))


def shred_activity_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timeout, retry, security and staging settings of activities."""
    return activities.activity_policies(read_valid_templates(spark, data_dir))


def shred_foreach_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level ForEach loops with their items and batch size."""
    return activities.foreach_loops(read_valid_templates(spark, data_dir))


def shred_copy_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the top-level copy activities into dotted attribute paths and their values."""
    return activities.copy_attributes(read_valid_templates(spark, data_dir))


def shred_lookup_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the query expressions of lookup activities."""
    return embedded_code.lookup_queries(read_valid_templates(spark, data_dir))


def shred_variable_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variable assignments with their activity and expression."""
    return embedded_code.variable_assignments(read_valid_templates(spark, data_dir))


def shred_sql_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL from reader queries and script blocks."""
    return embedded_code.sql_queries(read_valid_templates(spark, data_dir))


def shred_procedure_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored procedure calls with their normalized names and parameters."""
    return embedded_code.procedure_parameters(read_valid_templates(spark, data_dir))


def shred_procedure_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored procedure call by activity type and parameter count."""
    return embedded_code.procedure_calls(read_valid_templates(spark, data_dir))


def shred_template_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the root parameters of each template."""
    return parameters.template_parameters(read_valid_templates(spark, data_dir))


def shred_global_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the global parameters with the defaults they reference."""
    return parameters.global_parameters(read_valid_templates(spark, data_dir))


def shred_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the integration runtimes with their type and dependencies."""
    return connections.runtimes(read_valid_templates(spark, data_dir))


def shred_linked_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the connections (linked services) with their type, runtime and settings."""
    return connections.linked_services(read_valid_templates(spark, data_dir))


def shred_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets with their connection and their table or file."""
    return connections.datasets(read_valid_templates(spark, data_dir))


def shred_dataflow_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data flow steps that reference a dataset, with a human-readable target."""
    return dataflows.dataflow_steps(read_valid_templates(spark, data_dir))


def shred_dataflow_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dependencies of each data flow."""
    return dataflows.dataflow_dependencies(read_valid_templates(spark, data_dir))


def shred_dataflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data flows with their dependency counts."""
    return dataflows.dataflows(read_valid_templates(spark, data_dir))


def shred_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workflows with their activity, parameter and dependency counts."""
    return workflows.workflows(read_valid_templates(spark, data_dir))


def shred_workflow_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workflow parameters with their defaults."""
    return workflows.workflow_parameters(read_valid_templates(spark, data_dir))


def shred_workflow_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dependencies of each workflow."""
    return workflows.workflow_dependencies(read_valid_templates(spark, data_dir))


def shred_dependency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each workflow's dependencies by type."""
    return workflows.dependency_lists(read_valid_templates(spark, data_dir))


def shred_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the triggers with their state, recurrence and workflows."""
    return triggers.triggers(read_valid_templates(spark, data_dir))


def shred_trigger_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trigger's workflow references with all the trigger's settings."""
    return triggers.trigger_details(read_valid_templates(spark, data_dir))


def shred_trigger_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters that triggers pass, with their types and defaults."""
    return triggers.trigger_parameters(read_valid_templates(spark, data_dir))


def shred_trigger_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workflows that each trigger starts."""
    return triggers.trigger_workflows(read_valid_templates(spark, data_dir))


def shred_trigger_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode schedules into times of day and report invalid entries in ``schedule_faults``."""
    schedules = stage(triggers.extract_schedules(read_valid_templates(spark, data_dir)))
    Store(spark, output_dir).report(
        "schedule_faults", triggers.find_invalid_schedule_entries(schedules)
    )
    return triggers.explode_times_of_day(schedules)
