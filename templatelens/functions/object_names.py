"""Parse and normalize qualified database object names, such as ``db.[my schema].name``."""

from templatelens.functions.sql import let, literal

DEFAULT_SCHEMA = "dbo"

_PART_AFTER_DOT = r"\.((?:\[[^\]]*+\]?|[^.\[]++)*+)"


def split_object_name(name: str) -> str:
    """Split a name on the dots outside square brackets, and strip spaces and brackets."""
    parts = f"regexp_extract_all(concat('.', {name}), {literal(_PART_AFTER_DOT)}, 1)"
    return f"transform({parts}, _piece -> btrim(_piece, ' []'))"


def normalize_procedure_name(name: str) -> str:
    """Normalize a name to ``[schema].[name]``, dropping any server and database qualifiers.

    Also unescapes ``[[``, which templates use to keep a leading bracket from starting an expression.
    """
    schema = (
        f"coalesce(nullif(try_element_at(_pieces, -2), ''), {literal(DEFAULT_SCHEMA)})"
    )
    return let(
        "_pieces",
        split_object_name(f"replace({name}, '[[', '[')"),
        f"concat('[', {schema}, '].[', element_at(_pieces, -1), ']')",
    )
