"""Statically evaluate settings against known values.

A setting is a literal, a root parameter ``[parameters('name')]``, an expression prefixed with
``@``, or a string with ``@{...}`` interpolations; an expression object is treated as the text it
wraps. Expressions can nest to any depth and support string literals, references such as
``pipeline().parameters.name``, member access, ``concat``, ``toUpper``, ``toLower`` and
``createArray``. Anything else evaluates to unknown, which propagates to dependent expressions.

Settings and values are JSON nodes, with null representing unknown. A *scope* is an array of
``(key, value)`` entries keyed by lowercase reference; the first entry for a key takes precedence.
"""

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import flat_map
from templatelens.functions.sql import let, literal, struct
from templatelens.functions.text import fold, matches, reference_key

# Scope key prefixes.
PARAMETER_PREFIX = "pipeline().parameters."
GLOBAL_PREFIX = "pipeline().globalparameters."
DATASET_PREFIX = "dataset()."
VARIABLE_PREFIX = "variables."
ROOT_PREFIX = "parameters."
EMPTY_SCOPE = "CAST(array() AS array<struct<key: string, value: string>>)"

_ROOT_PARAMETER = r"(?s)\A\[parameters\('(.*)'\)\]\z"
_INTERPOLATION = r"@\{(?:'[^']*+'|[^}']++)*+\}"
_PART = rf"{_INTERPOLATION}|(?:[^@]++|(?!{_INTERPOLATION})@)++"
_MEMBER = r"\s*+\.\s*+\w++"
_REFERENCE = (
    rf"pipeline\(\s*+\){_MEMBER}{_MEMBER}|dataset\(\s*+\){_MEMBER}|item\(\s*+\)"
)
_TOKEN = rf"(?iU)(?:'[^']*+')++|{_REFERENCE}|\w++\s*+\(|\.\s*+\w++|\w++|\S"
_EMPTY_VALUES = "CAST(array() AS array<string>)"


def unwrapped(setting: str) -> str:
    """Return the value node of an expression object, or any other setting unchanged."""
    wrapped = json.read(
        setting, type=json.scalar_at("type"), node=json.node_at("value")
    )
    is_expression = matches("_wrapped.type", "Expression")
    return let("_wrapped", wrapped, f"IF({is_expression}, _wrapped.node, {setting})")


def is_dynamic(text: str) -> str:
    """Check whether a setting's text is dynamic rather than a literal."""
    return f"({text} RLIKE {literal(f'{_ROOT_PARAMETER}|^@|@[{{]')})"


def evaluate(setting: str, scope: str, placeholder: str = "NULL") -> str:
    """Evaluate an :func:`unwrapped` setting in ``scope``.

    If provided, ``placeholder`` replaces each unknown part of a concatenation.
    """
    part = f"""IF(_part RLIKE {literal(rf"^{_INTERPOLATION}\z")} OR _is_formula,
        {_evaluate_expression("substr(_part, 3, length(_part) - 3)", scope, placeholder)}, {json.from_text("_part")})"""
    parts = f"""IF(_is_formula, array(concat('@{{', substr(_text, 2), '}}')),
        regexp_extract_all(_text, {literal(_PART)}, 0))"""
    value = f"IF(_is_formula, _values[0], {_concat('_values', placeholder)})"
    value = let("_values", f"transform({parts}, _part -> {part})", value)
    root_key = reference_key(f"regexp_extract(_text, {literal(_ROOT_PARAMETER)}, 1)")
    result = f"""CASE
        WHEN {is_dynamic("_text")} IS NOT TRUE THEN {setting}
        WHEN _text RLIKE {literal(_ROOT_PARAMETER)} THEN {_lookup(scope, f"'{ROOT_PREFIX}' || {root_key}")}
        ELSE {let("_is_formula", "_text RLIKE '^@(?![{])'", value)} END"""
    return let("_text", json.scalar(setting), result)


def bind(prefix: str, settings: str, scope: str = EMPTY_SCOPE) -> str:
    """Evaluate ``(name, setting)`` pairs in ``scope``; return a scope keyed by ``<prefix><name>``."""
    entry = struct(
        key=f"concat({literal(prefix)}, {fold('_pair.name')})",
        value=evaluate("_pair.setting", scope),
    )
    return f"transform({settings}, _pair -> {entry})"


def loop_scopes(loops: str, scope: str) -> str:
    """Build one scope per iteration of nested loops over the settings ``loops``, outermost first.

    A loop over anything other than a known array yields one iteration with an unknown ``item()``.
    """
    items = f"IF({json.is_array('_list')}, {json.elements('_list')}, array(NULL))"
    inner_scope = (
        f"array_prepend(_outer, {struct(key=literal('item()'), value='_item')})"
    )
    iterations = let(
        "_list",
        evaluate("_loop", "_outer"),
        f"transform({items}, _item -> {inner_scope})",
    )
    initial_scopes = (
        f"CAST(array({scope}) AS array<array<struct<key: string, value: string>>>)"
    )
    expanded_scopes = flat_map("_scopes", "_outer", iterations)
    return (
        f"aggregate({loops}, {initial_scopes}, (_scopes, _loop) -> {expanded_scopes})"
    )


def _evaluate_expression(text: str, scope: str, placeholder: str) -> str:
    """Evaluate an expression by folding over its tokens with a stack of call frames.

    Each frame holds an open call and its arguments so far. ``_top`` is the innermost frame, and
    ``last`` is 0 until its current argument has a value.
    """

    def make_frame(name: str, values: str, has_value: str) -> str:
        return struct(name=name, values=values, last=has_value)

    def append_arg(frame: str, value: str) -> str:
        return make_frame(
            f"{frame}.name", f"array_append({frame}.values, {value})", "1"
        )

    single_arg = f"IF(size(_top.values) = 1, {json.scalar('_top.values[0]')}, NULL)"
    elements = f"transform(_top.values, _value -> {json.to_embedded('_value')})"
    result = f"""CASE _top.name
        WHEN 'concat(' THEN {_concat("_top.values", placeholder)}
        WHEN 'toupper(' THEN {json.from_text(f"upper({single_arg})")}
        WHEN 'tolower(' THEN {json.from_text(f"lower({single_arg})")}
        WHEN 'variables(' THEN {_lookup(scope, f"concat('{VARIABLE_PREFIX}', {fold(single_arg)})")}
        WHEN 'createarray(' THEN IF(exists(_top.values, _value -> _value IS NULL),
            NULL, concat('[', array_join({elements}, ','), ']'))
        END"""
    unquoted = f"replace(substr(_token, 2, length(_token) - 2), {literal("''")}, {literal("'")})"
    scope_value = _lookup(scope, "_word")
    operand = (
        f"IF(_token LIKE {literal("'%'")}, {json.from_text(unquoted)}, {scope_value})"
    )
    members = let("_object", "element_at(_top.values, -1)", json.members("_object"))
    member = (
        f"get(filter({members}, _m -> concat('.', {fold('_m.key')}) = _word), 0).value"
    )
    updated_args = (
        f"array_append(slice(_top.values, 1, size(_top.values) - 1), {member})"
    )
    outer_frames = "slice(_stack, 1, size(_stack) - 1)"
    step = f"""CASE
        WHEN _word = ')' THEN IF(size(_stack) > 1 AND (_top.last = 1 OR size(_top.values) = 0),
            array_append(slice(_stack, 1, size(_stack) - 2),
                {append_arg("element_at(_stack, -2)", result)}), NULL)
        WHEN _top.last = 1 THEN CASE
            WHEN _word = ',' THEN array_append({outer_frames}, {make_frame("_top.name", "_top.values", "0")})
            WHEN _word LIKE '._%' THEN array_append({outer_frames}, {make_frame("_top.name", updated_args, "1")}) END
        WHEN _word LIKE '%(' THEN array_append(_stack, {make_frame("_word", _EMPTY_VALUES, "0")})
        WHEN _word <> ',' THEN array_append({outer_frames}, {append_arg("_top", operand)})
        END"""
    step = let("_word", r"lower(regexp_replace(_token, '\\s', ''))", step)
    initial_stack = f"array({make_frame("''", _EMPTY_VALUES, '0')})"
    return f"""aggregate(
        regexp_extract_all({text}, {literal(_TOKEN)}, 0),
        CAST({initial_stack} AS array<struct<name: string, values: array<string>, last: int>>),
        (_stack, _token) -> {let("_top", "element_at(_stack, -1)", step)},
        _stack -> IF(size(_stack) = 1, get(_stack[0].values, 0), NULL))"""


def _lookup(scope: str, key: str) -> str:
    return let(
        "_key", key, f"get(filter({scope}, _entry -> _entry.key = _key), 0).value"
    )


def _concat(values: str, placeholder: str) -> str:
    part = f"coalesce({json.scalar('_value')}, {placeholder})"
    return json.from_text(
        f"aggregate({values}, '', (_all, _value) -> concat(_all, {part}))"
    )
