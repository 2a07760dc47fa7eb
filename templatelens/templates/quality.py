"""Data quality checks for issues that shredding would mask or fail on.

The checks cover all valid templates, whether or not they are eligible for shredding.
"""

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import flat_map
from templatelens.functions.sql import let, struct, unpack
from templatelens.operators.keys import repeated_keys
from templatelens.templates import activity_lists as lists
from templatelens.templates.connections import DATASET_SERVICE
from templatelens.templates.documents import DATASETS, WORKFLOWS, of_kind, resources


def find_duplicate_names(parsed_templates: DataFrame) -> DataFrame:
    """Find duplicate resource names per kind, and activity names per workflow at any depth."""
    resource_key = struct(
        key_scope="'resource'", owner_name="resource_kind", key_name="resource_name"
    )
    activity_key = struct(
        key_scope="'activity'",
        owner_name="resource_name",
        key_name="coalesce(a.activity, '')",
    )
    activity_keys = (
        f"transform({lists.flatten_activities('resource')}, a -> {activity_key})"
    )
    all_keys = f"array_append(IF(resource_kind = '{WORKFLOWS}', {activity_keys}, array()), {resource_key})"
    keys_df = resources(parsed_templates).selectExpr(
        "template_id", f"inline({all_keys})"
    )
    return repeated_keys(keys_df, keys_df.columns)


def count_missing_names(parsed_templates: DataFrame) -> DataFrame:
    """Count missing names, types and linked services for each template that is missing any."""

    def count_matching(items: str, condition: str) -> str:
        return f"bigint(size(filter({items}, item -> {condition})))"

    name = json.read_field("item.resource", json.scalar_at("name"))
    service = json.read_field("item.resource", DATASET_SERVICE)
    counts = dict(
        unnamed_resources=count_matching(
            "resources", f"item.resource_name = '' AND {name} IS NULL"
        ),
        unnamed_activities=count_matching("activities", "item.activity IS NULL"),
        untyped_activities=count_matching("activities", "item.activity_type IS NULL"),
        unlinked_datasets=count_matching(of_kind(DATASETS), f"{service} IS NULL"),
    )
    activities = flat_map(
        of_kind(WORKFLOWS), "r", lists.flatten_activities("r.resource")
    )
    return parsed_templates.selectExpr(
        "template_id",
        "factory_id",
        unpack(let("activities", activities, struct(**counts))),
    ).filter(f"{' + '.join(counts)} > 0")
