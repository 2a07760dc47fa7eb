"""Strictly validate JSON documents and split them into their top-level parts.

Spark's parser ignores trailing content after the first value. To detect it, a document is parsed as
an array element next to a sentinel (``_fence``): its own hash, which the text cannot contain. The
sentinel appears at the expected position only if the text was exactly one value.
"""

from templatelens.functions import json_nodes as json
from templatelens.functions.sql import identifier, let, literal, struct

# Whitespace allowed around a document: space, tab, line feed, form feed, carriage return.
_WHITESPACE = " \t\n\f\r"

# The schema's ``_error`` field is populated on any syntax error or type mismatch.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

# Matches the next well-formed string and captures the text before it.
_NEXT_STRING = r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

# A string can be mistaken for an object if it starts with a literal or escaped brace.
_OBJECT_LIKE_STRING_PREFIXES = ('"{', '"\\u007')


def trim_document(text: str) -> str:
    """Strip leading and trailing whitespace from a document."""
    is_trimmed = f"startswith({text}, '{{') AND endswith({text}, '}}')"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(_WHITESPACE)}))"


def compact_document(text: str) -> str:
    """``text`` as compact JSON, or null unless it is exactly one strict JSON object or array.

    Numbers stay as they were written: they pass the parser as strings that start with the fence.
    """
    protected = _protect_numbers("_json")
    wrapped = f"IF({json.is_container('_json')}, concat('[', {protected}, ',', _fence, ']'), NULL)"
    is_single_value = "size(_pair) = 2 AND get(_pair, 1) = _fence"
    result = f"IF({is_single_value}, {_restore_numbers('_pair[0]')}, NULL)"
    result = let(
        "_pair",
        json.from_json(wrapped, "array<string>", **_STRICT_JSON_OPTIONS),
        result,
    )
    result = let("_is_fragile", json.may_have_lossy_numbers("_json"), result)
    return let("_json", trim_document(text), let("_fence", _fence("_json"), result))


def is_well_formed(text: str) -> str:
    """Whether ``text`` is one strict JSON object or array, even one beyond the parser's limits.

    Spark cannot copy a value that nests about 1,000 deep, nor read a key of over 50,000 characters,
    so :func:`compact_document` is null for those. Here strings are emptied and values only skipped.
    Only a single value fits both as an object's member and as an array's element.
    """
    skeleton = (
        f"""regexp_replace({trim_document(text)}, {literal(_NEXT_STRING)}, '$1""')"""
    )
    checks = [json.is_container("_json")]
    for value in ("_json", "'[', _json, ']'"):
        wrapped = (
            f"""concat('{{"value":', {value}, ',"fence":', {_fence("_json")}, '}}')"""
        )
        schema = "fence string, _error string"
        parsed = json.from_json(
            wrapped, schema, maxNestingDepth=str(2**31 - 1), **_STRICT_JSON_OPTIONS
        )
        checks.append(
            let(
                "_all",
                parsed,
                f"_all._error IS NULL AND _all.fence = {_fence('_json')}",
            )
        )
    return let("_json", skeleton, f"({' AND '.join(checks)}) IS TRUE")


def parse_document(text: str) -> str:
    """Return the root node of ``text``, or null if :func:`compact_document` returns null."""
    return json.to_node(compact_document(text))


def split_document(text: str, object_key: str, list_key: str) -> str:
    """Extract a top-level object and array of objects into a struct, using their keys as field names.

    Objects are returned as compact JSON rather than nodes, and non-object values never start with
    a brace. The struct is null if :func:`compact_document` returns null.

    The fast path validates and splits a document in a single parse. Documents with an unexpected
    structure or object-like strings fall back to reading from the root node. Both paths
    serialize objects identically and preserve the original number formatting.
    """
    field_types = {object_key: "string", list_key: "array<string>"}
    fields_ddl = ", ".join(
        f"{identifier(key)}: {dtype}" for key, dtype in field_types.items()
    )
    schema = f"values array<struct<fence: string, {fields_ddl}>>, _error string"
    sentinel = f"""concat('{{"fence":', _fence, '}}')"""
    protected = _protect_numbers(text)
    wrapped = f"""concat('{{"values":[', {sentinel}, ',', {protected}, ',', {sentinel}, ']}}')"""
    prefix_checks = [
        f"contains({text}, {literal(prefix)})"
        for prefix in _OBJECT_LIKE_STRING_PREFIXES
    ]
    is_unambiguous = f"NOT ({' OR '.join(prefix_checks)})"
    parsed = json.from_json(
        f"IF({is_unambiguous}, {wrapped}, NULL)", schema, **_STRICT_JSON_OPTIONS
    )
    is_valid = f"""_all._error IS NULL AND size(_all.values) = 3
        AND get(_all.values, 0).fence = _fence AND get(_all.values, 2).fence = _fence
        AND get(_all.values, 1) IS NOT NULL"""
    list_items = f"coalesce(_all.values[1].{identifier(list_key)}, array())"
    fast_fields = {
        object_key: _restore_numbers(f"_all.values[1].{identifier(object_key)}"),
        list_key: f"transform({list_items}, _text -> {_restore_numbers('_text')})",
    }
    fallback_fields = {
        object_key: json.node_at(object_key).then(_compact_object_or_null),
        list_key: json.elements_at(list_key).then(
            lambda nodes: f"transform({nodes}, _node -> {_compact_object_or_null('_node')})"
        ),
    }
    fallback = f"IF(_root IS NULL, NULL, {json.read('_root', **fallback_fields)})"
    result = f"IF({is_valid}, {struct(**fast_fields)}, {let('_root', parse_document(text), fallback)})"
    result = let(
        "_is_fragile", json.may_have_lossy_numbers(text), let("_all", parsed, result)
    )
    return let("_fence", _fence(text), result)


def _protect_numbers(text: str) -> str:
    """If ``_is_fragile`` is true, quote lossy numbers and prefix them with ``_fence``."""
    return f"IF(_is_fragile, {json.quote_lossy_numbers(text, '_fence')}, {text})"


def _restore_numbers(part: str) -> str:
    """Undo :func:`_protect_numbers` in a parsed part of the text."""
    restored = f"""regexp_replace({part}, concat('"', _fence, '([^"]++)"'), '$1')"""
    return f"IF(_is_fragile AND contains({part}, _fence), {restored}, {part})"


def _compact_object_or_null(node: str) -> str:
    return f"IF({json.is_object(node)}, {json.to_compact(node)}, NULL)"


def _fence(text: str) -> str:
    return f"CAST(xxhash64({text}) AS STRING)"
