"""Shredded tables for integration runtimes, linked services and datasets."""

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.templates.documents import (
    DATASETS,
    LINKED_SERVICES,
    RUNTIMES,
    dependencies,
    read_resources,
)

DATASET_SERVICE = json.scalar_at("properties.linkedServiceName.referenceName")
LOCATION = "properties.typeProperties.location"
# Fields that identify the table or file a dataset points to.
DATASET_LOCATION_FIELDS = {
    "service": DATASET_SERVICE.or_empty(),
    "schema": json.resolved_at("properties.typeProperties.schema"),
    "table": json.resolved_at("properties.typeProperties.table"),
    "container": json.scalar_at(f"{LOCATION}.container", f"{LOCATION}.fileSystem"),
    "folder": json.scalar_at(f"{LOCATION}.folderPath"),
    "file": json.scalar_at(f"{LOCATION}.fileName"),
}


def runtimes(templates: DataFrame) -> DataFrame:
    """Return one row per integration runtime and dependency, with nulls if it has no dependency."""
    return (
        read_resources(
            templates,
            RUNTIMES,
            "runtime",
            runtime_type=json.scalar_at("properties.type"),
            dependencies=dependencies(),
        )
        .selectExpr(
            "template_id", "runtime", "inline_outer(dependencies)", "runtime_type"
        )
        .replace("", None, "dependency_name")
    )


def linked_services(templates: DataFrame) -> DataFrame:
    """Return linked services, keeping their type-specific settings as JSON so none are lost."""
    return read_resources(
        templates,
        LINKED_SERVICES,
        "linked_service",
        service_type=json.scalar_at("properties.type"),
        connect_via=json.scalar_at("properties.connectVia.referenceName"),
        connect_via_type=json.scalar_at("properties.connectVia.type"),
        parameters_json=json.fragment_at("properties.parameters"),
        annotations_json=json.fragment_at("properties.annotations").null_if("[]"),
        type_properties_json=json.fragment_at("properties.typeProperties"),
        resource_json=json.fragment("resource"),
    )


def datasets(templates: DataFrame) -> DataFrame:
    """Return datasets with their linked service and target table or file."""
    return read_resources(
        templates,
        DATASETS,
        "dataset",
        dataset_type=json.scalar_at("properties.type").or_empty(),
        linked_service=DATASET_LOCATION_FIELDS["service"],
        folder=json.scalar_at("properties.folder.name"),
        description=json.scalar_at("properties.description"),
        schema_json=json.fragment_at("properties.schema").null_if("[]"),
        parameters_json=json.fragment_at("properties.parameters"),
        annotations_json=json.fragment_at("properties.annotations").null_if("[]"),
        type_properties_json=json.fragment_at("properties.typeProperties"),
        target_table=DATASET_LOCATION_FIELDS["table"],
        target_schema=DATASET_LOCATION_FIELDS["schema"],
        file_location=DATASET_LOCATION_FIELDS["container"],
        folder_path=DATASET_LOCATION_FIELDS["folder"],
        file_name=DATASET_LOCATION_FIELDS["file"],
    )
