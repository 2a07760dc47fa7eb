"""Summaries of stored templates that are independent of resource kind."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.functions import json_nodes as json
from templatelens.functions.json_documents import compact_document, trim_document
from templatelens.functions.sql import alias_expressions, struct, unpack
from templatelens.operators.joins import Lookup
from templatelens.session import stage
from templatelens.templates.documents import dependencies, get_latest_usable, resources


def compute_fingerprints(submissions: DataFrame) -> DataFrame:
    """Compute each valid template's sizes, hash and first identical template id in its factory."""
    fingerprints = stage(
        _filter_valid_documents(submissions).select(
            "template_id",
            "factory_id",
            F.expr("bigint(length(document)) AS json_length"),
            F.expr("bigint(octet_length(document)) AS byte_length"),
            F.expr("sha2(document, 256) AS fingerprint"),
            _compressed_length("document").alias("compressed_length"),
        )
    )
    key_columns = ["factory_id", "fingerprint"]
    first_ids = fingerprints.groupBy(*key_columns).agg(
        F.min("template_id").alias("first_identical_id")
    )
    joined_df = Lookup(first_ids, key_columns).join(
        fingerprints, spread_by="template_id"
    )
    return joined_df.select(*fingerprints.columns, "first_identical_id")


def latest_documents(submissions: DataFrame) -> DataFrame:
    """Return each factory's valid submission with the highest id and its trimmed ``document``."""
    return get_latest_usable(submissions, _filter_valid_documents)


def resource_properties(templates: DataFrame) -> DataFrame:
    """Explode each resource's ``properties`` into one row per member with position and JSON type."""
    members = json.read_field("resource", json.members_at("properties"))
    return (
        resources(templates)
        .selectExpr("*", f"posexplode({members}) AS (position, member)")
        .selectExpr(
            "template_id",
            "resource_kind",
            "resource_name",
            *alias_expressions(
                property_no="position + 1",
                property_name="member.key",
                json_type=json.type_code("member.value"),
                scalar_value=json.scalar("member.value"),
                fragment_json=json.fragment("member.value"),
            ),
        )
    )


def resource_list(templates: DataFrame) -> DataFrame:
    """Return one row per resource with its type, dependency count and export time."""
    summary = json.read(
        "resource",
        resource_type=json.scalar_at("properties.type"),
        dependency_count=dependencies().then(
            lambda array_expr: f"bigint(size({array_expr}))"
        ),
    )
    return resources(templates).selectExpr(
        "template_id",
        "resource_pos",
        "factory_id",
        "exported_at",
        "resource_kind",
        "resource_name",
        unpack(summary),
    )


def _filter_valid_documents(submissions: DataFrame) -> DataFrame:
    is_valid = f"{compact_document('body')} IS NOT NULL"
    return (
        submissions.selectExpr("*", unpack(struct(is_valid=is_valid)))
        .filter("is_valid")
        .selectExpr(
            "* EXCEPT (body, is_valid)",
            *alias_expressions(document=trim_document("body")),
        )
    )


def _compressed_length(column: str) -> Column:
    """Compute the Zstandard-compressed size in bytes with a UDF, as Spark SQL has no built-in."""

    @F.arrow_udf("bigint")
    def compressed_length(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        return pa.array(
            [len(codec.compress(text.as_buffer())) for text in texts], pa.int64()
        )

    return compressed_length(column)
