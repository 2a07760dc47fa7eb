"""Extract the root parameters of templates and resolve references to them."""

from pyspark.sql import DataFrame

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import distinct_by
from templatelens.functions.sql import literal, alias_expressions, struct, unpack
from templatelens.functions.text import fold, reference_key
from templatelens.templates.documents import GLOBAL_PARAMETERS, read_resources

# LIKE pattern for root parameters that only hold a global parameter value; "_" is a wildcard.
_GLOBAL_VALUE_NAMES = "default_properties_%_value"

_PARAMETER_REFERENCE = r"(?s)\A\[parameters\('(.*)'\)\]\z"


def template_parameters(templates: DataFrame) -> DataFrame:
    """Return the root parameters, excluding those that only hold global parameter values."""
    declaration = json.read(
        "value",
        parameter_name="key",
        data_type=json.scalar_at("type"),
        metadata=json.scalar_at("metadata"),
        default_value=json.scalar_at("defaultValue"),
    )
    return (
        templates.selectExpr("template_id", f"inline({json.members('parameters')})")
        .filter(f"{fold('key')} NOT LIKE {literal(_GLOBAL_VALUE_NAMES)}")
        .selectExpr("template_id", unpack(declaration))
    )


def global_parameters(templates: DataFrame) -> DataFrame:
    """Return each global parameter with the default value of the root parameter it references."""
    parameter = json.read(
        "member.value",
        parameter_name="member.key",
        data_type=json.scalar_at("type"),
        declaration=json.scalar_at("value").then(referred_parameter),
    )
    default_value = json.read_field("declaration", json.scalar_at("defaultValue"))
    return (
        read_resources(
            with_root_parameters(templates),
            GLOBAL_PARAMETERS,
            "resource_name",
            members=json.members_at("properties").then(
                lambda members: f"transform({members}, member -> {parameter})"
            ),
        )
        .selectExpr("template_id", "resource_name", "inline(members)")
        .selectExpr(
            "* EXCEPT (declaration)", *alias_expressions(parameter_value=default_value)
        )
    )


def with_root_parameters(templates: DataFrame) -> DataFrame:
    """Add the ``root_parameters`` lookup column used by :func:`referred_parameter`."""
    return templates.selectExpr(
        "*", *alias_expressions(root_parameters=to_folded_key_map("parameters"))
    )


def referred_parameter(text: str) -> str:
    """The declaration node of the root parameter that ``[parameters('name')]`` refers to."""
    return f"root_parameters[{referenced_parameter_name(text)}]"


def referenced_parameter_name(text: str) -> str:
    """The folded name in ``[parameters('name')]``; null for any other text."""
    return reference_key(f"regexp_extract({text}, {literal(_PARAMETER_REFERENCE)}, 1)")


def to_folded_key_map(node: str) -> str:
    """Return SQL mapping an object's case-folded keys to nodes, keeping the first entry per key."""
    entry = struct(key=fold("member.key"), value="member.value")
    entries = f"transform({json.members(node)}, member -> {entry})"
    return f"map_from_entries({distinct_by(entries, lambda member: f'{member}.key')})"
