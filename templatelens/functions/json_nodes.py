"""Read semi-structured JSON while preserving types and key order.

``from_json`` preserves key order but cannot distinguish the string ``"[x]"`` from an array in its
output; variants preserve types but sort the keys. Templates need both, since their expressions are
strings in square brackets. :func:`to_node` therefore prefixes a marker to every string value that
could be mistaken for another type. It also quotes, without a marker, every number that
the parser would round to a double. The resulting *node* is a plain string column whose first
character identifies its type:

=================  ===========================================
null               JSON null, or a missing path
``{`` or ``[``     an object or array, as compact JSON
digit or ``-``     a number
``true, false``    a boolean
anything else      a string, excluding any leading marker
=================  ===========================================

:func:`scalar` and :func:`fragment` convert nodes back to unmarked values, and :func:`read` extracts
any number of paths from a node in a single parse.
"""

from collections.abc import Callable
from dataclasses import dataclass

from templatelens.functions.arrays import collect_descendants
from templatelens.functions.sql import identifier, let, literal, literals, struct

_STRING_MARKER = "~"
_NOT_A_KEY = r'(?!(?:[^"\\]++|\\.)*+":)'
# In compact JSON, only an opening quote can be unescaped and followed by one of these characters.
_AMBIGUOUS_STRING = (
    rf'"(?=[\[{{{_STRING_MARKER}0-9tf-])(?<!\\")(?=[^tf]|true"|false"){_NOT_A_KEY}'
)
_MARKED_STRING = rf'"{_STRING_MARKER}(?<!\\"{_STRING_MARKER}){_NOT_A_KEY}'
_QUOTED_NUMBER = r'"(?=[0-9-])(?<!\\")([-+.0-9eE]++)"(?!:)'
# A valid number with a fraction or exponent, or negative zero. ``_NEXT_LOSSY_NUMBER`` matches
# each occurrence outside a string.
_LOSSY_NUMBER = r"(?:-?+(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+|-0)(?=\s*+[,\]}])"
_NEXT_LOSSY_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"'
    rf"|(?!{_LOSSY_NUMBER})[-+.0-9eE]++)*+)({_LOSSY_NUMBER})"
)
_LOSSY_NUMBER_HINT = r"[0-9](?:[.eE][-+]?+[0-9]++|(?<=-0))\s*+[,\]}]"
_ESCAPED_SURROGATE_PAIR = r"\\u(?=D[89AB]..\\uD[C-F])"

_NODE = "string"
_NODE_LIST = "array<string>"
_NODE_MAP = "map<string,string>"

_NO_LENGTH_LIMITS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


def from_json(text: str, schema: str, **options: str) -> str:
    """Call Spark's ``from_json`` with no length limit on strings or numbers."""
    map_args = literals(
        part for option in (_NO_LENGTH_LIMITS | options).items() for part in option
    )
    return f"from_json({text}, {literal(schema)}, map({map_args}))"


def to_node(compact_json: str) -> str:
    """Convert a compact JSON object or array to a node."""
    marker = literal('"' + _STRING_MARKER)
    marked = f"regexp_replace({compact_json}, {literal(_AMBIGUOUS_STRING)}, {marker})"
    quoted = quote_lossy_numbers("_marked")
    return let(
        "_marked", marked, f"IF({may_have_lossy_numbers('_marked')}, {quoted}, _marked)"
    )


def to_compact(node: str) -> str:
    """Convert a node back to compact JSON; the inverse of :func:`to_node`."""
    quote = literal('"')
    unquoted = f"regexp_replace({node}, {literal(_QUOTED_NUMBER)}, '$1')"
    return f"regexp_replace({unquoted}, {literal(_MARKED_STRING)}, {quote})"


def may_have_lossy_numbers(text: str) -> str:
    """Cheaply check for numbers that parsing would reformat; false positives are possible."""
    return f"{text} RLIKE {literal(_LOSSY_NUMBER_HINT)}"


def quote_lossy_numbers(text: str, prefix: str = "''") -> str:
    """Convert numbers that parsing would reformat to strings starting with ``prefix``.

    Invalid JSON remains invalid.
    """
    quoted = f"""concat('$1"', {prefix}, '$2"')"""
    return f"regexp_replace({text}, {literal(_NEXT_LOSSY_NUMBER)}, {quoted})"


def from_text(text: str) -> str:
    """Convert a string to a node. The marker is always added, as a redundant one is harmless."""
    return f"concat('{_STRING_MARKER}', {text})"


def to_embedded(node: str) -> str:
    """Serialize a node for embedding in an object or array node."""
    is_unquoted = (
        f"{node} IS NULL OR {is_container(node)} OR {node} IN ('true', 'false')"
    )
    return f"IF({is_unquoted}, {node}, btrim(to_json(array({node})), '[]'))"


def from_members(pairs: str) -> str:
    """Build an object node from ``(key, value)`` pairs; the inverse of :func:`members`."""
    key = "btrim(to_json(array(_pair.key)), '[]')"
    member = f"concat({key}, ':', coalesce({to_embedded('_pair.value')}, 'null'))"
    return f"concat('{{', array_join(transform({pairs}, _pair -> {member}), ','), '}}')"


def from_elements(nodes: str) -> str:
    """Build an array node from ``nodes``; the inverse of :func:`elements`."""
    serialized = f"transform({nodes}, _each -> {to_embedded('_each')})"
    return f"concat('[', array_join({serialized}, ',', 'null'), ']')"


def is_object(node: str) -> str:
    """Check whether the node is an object; returns null for null input."""
    return f"startswith({node}, '{{')"


def is_array(node: str) -> str:
    """Check whether the node is an array; returns null for null input."""
    return f"startswith({node}, '[')"


def is_container(node: str) -> str:
    """Check whether the node is an object or an array; returns null for null input."""
    return f"({is_object(node)} OR {is_array(node)})"


def type_code(node: str) -> str:
    """Return the node's type code: 0 null, 1 string, 2 number, 3 boolean, 4 array, 5 object."""
    return f"""CASE
        WHEN {node} IS NULL THEN 0
        WHEN {is_object(node)} THEN 5
        WHEN {is_array(node)} THEN 4
        WHEN {node} IN ('true', 'false') THEN 3
        WHEN {node} RLIKE '^[0-9-]' THEN 2
        ELSE 1 END"""


def is_string(node: str) -> str:
    """Check whether the node is a string."""
    return f"{type_code(node)} = 1"


def scalar(node: str) -> str:
    """Return a string, number or boolean as text, or null for other types."""
    return (
        f"CASE WHEN startswith({node}, '{_STRING_MARKER}') THEN substr({node}, 2)"
        f" WHEN NOT {is_container(node)} THEN {node} END"
    )


def fragment(node: str) -> str:
    """Return an object or array as compact JSON in original key order, or null for other types."""
    return f"IF({is_container(node)}, {to_compact(_unescape_surrogates(node))}, NULL)"


def value(node: str) -> str:
    """Return the node's scalar value, falling back to its JSON fragment."""
    return f"coalesce({scalar(node)}, {fragment(node)})"


def elements(node: str) -> str:
    """Return an array's elements as nodes; empty for other types."""
    return _as_elements(_parse(node, _NODE_LIST))


def members(node: str) -> str:
    """Return an object's ``(key, value)`` pairs in document order; empty for other types."""
    return let("_map", _parse(node, _NODE_MAP), _as_members("_map"))


def may_contain_keys(node: str, *keys: str) -> str:
    """Cheaply check for any of ``keys`` (plain words) at any depth; false positives are possible."""
    patterns = (literal(f'{key}":') for key in keys)
    return f"({' OR '.join(f'contains({node}, {pattern})' for pattern in patterns)})"


def flatten_object(node: str) -> str:
    """Flatten an object to ``(path, node)`` pairs with dot-separated paths.

    Objects are expanded recursively and never appear as leaves; arrays are not expanded.
    """
    root = struct(path="CAST(NULL AS STRING)", node=node)
    child = struct(
        path="concat_ws('.', _parent.path, _member.key)", node="_member.value"
    )
    children = f"transform({members('_parent.node')}, _member -> {child})"
    descendants = collect_descendants(
        root, "_parent", f"IF({is_object('_parent.node')}, {children}, array())"
    )
    return f"filter({descendants}, _found -> {is_object('_found.node')} IS NOT TRUE)"


def find_arrays(node: str, key: str) -> str:
    """Find every array under ``key`` (a plain word) at any depth, as ``(depth, node)`` pairs.

    ``depth`` counts the keys and indexes from ``node`` to the object containing the key. The result
    is ordered by depth and then by position. Branches without the key are pruned before parsing.
    """
    root = struct(depth="-1", node=node, is_hit="false")
    is_match = f"_member.key = {literal(key)} AND {is_array('_member.value')}"
    member_child = struct(
        depth="_parent.depth + 1", node="_member.value", is_hit=is_match
    )
    element_child = struct(depth="_parent.depth + 1", node="_element", is_hit="false")
    children = f"""concat(
        transform({members("_parent.node")}, _member -> {member_child}),
        transform({elements("_parent.node")}, _element -> {element_child}))"""
    pattern = literal(f'"{key}":[')
    candidates = f"filter({children}, _child -> _child.is_hit OR contains(_child.node, {pattern}))"
    pruned_children = f"IF(contains(_parent.node, {pattern}), {candidates}, array())"
    return f"filter({collect_descendants(root, '_parent', pruned_children)}, _found -> _found.is_hit)"


@dataclass(frozen=True)
class Field:
    """A field specification for :func:`read`: ``convert`` is applied to the nodes at ``paths``."""

    paths: tuple[str, ...]
    convert: Callable[..., str]
    parsed_as: str = _NODE

    def then(self, convert: Callable[[str], str]) -> "Field":
        """Return a copy of this field with an additional conversion applied."""
        return Field(
            self.paths, lambda *nodes: convert(self.convert(*nodes)), self.parsed_as
        )

    def or_empty(self) -> "Field":
        """Return a copy of this field that replaces null with an empty string."""
        return self.then(lambda text: f"coalesce({text}, '')")

    def null_if(self, text: str) -> "Field":
        """Return a copy of this field that replaces the constant ``text`` with null."""
        return self.then(
            lambda expr: f"get(array_remove(array({expr}), {literal(text)}), 0)"
        )


def node_at(path: str) -> Field:
    """Select the node at a dot-separated path, matching keys exactly."""
    return Field((path,), str)


def scalar_at(*paths: str) -> Field:
    """Select the first non-null scalar at the given paths."""
    if len(paths) == 1:
        return Field(paths, scalar)
    return Field(paths, lambda *nodes: f"coalesce({', '.join(map(scalar, nodes))})")


def resolved_at(path: str) -> Field:
    """Select a setting stored either as a literal or under ``value`` in an expression object."""
    return scalar_at(path, f"{path}.value")


def int_at(path: str) -> Field:
    """Select the scalar at a path as a 32-bit integer, or null if invalid."""
    return scalar_at(path).then(to_int)


def boolean_at(path: str) -> Field:
    """Select the scalar at a path as a boolean, or null unless it is ``true`` or ``false``."""
    return scalar_at(path).then(
        lambda text: f"map('true', true, 'false', false)[{text}]"
    )


def fragment_at(path: str) -> Field:
    """Select the object or array at a path as compact JSON."""
    return Field((path,), fragment)


def elements_at(path: str) -> Field:
    """Select the :func:`elements` of the array at a path."""
    return Field((path,), _as_elements, _NODE_LIST)


def members_at(path: str) -> Field:
    """Select the :func:`members` of the object at a path."""
    return Field((path,), _as_members, _NODE_MAP)


def to_int(text: str) -> str:
    """Parse ``text`` as a 32-bit integer, returning null if invalid."""
    int_pattern = literal(r"\A[+-]?[0-9]+\z")
    return f"try_cast(regexp_extract({text}, {int_pattern}, 0) AS INT)"


def read(node: str, /, **fields: Field | str) -> str:
    """Extract ``fields`` from the object ``node`` into a struct, parsing the node once.

    Plain SQL expressions in ``fields`` are passed through. A non-object node is treated as an
    empty object. For example::

        read("node", name=scalar_at("name").or_empty(), retry=int_at("policy.retry"), no="i + 1")
    """
    field_specs = [field for field in fields.values() if isinstance(field, Field)]

    def build_struct(resolve: Callable[[Field], str]) -> str:
        return struct(
            **{n: resolve(f) if isinstance(f, Field) else f for n, f in fields.items()}
        )

    return _with_fields(node, field_specs, build_struct)


def read_field(node: str, field: Field) -> str:
    """Extract a single field from the object ``node``."""
    return _with_fields(node, [field], lambda resolve: resolve(field))


def _with_fields(
    node: str, fields: list[Field], body: Callable[[Callable[[Field], str]], str]
) -> str:
    """Parse ``node`` for ``fields`` and pass ``body`` a resolver for each field's expression.

    A path requested with two types, or along with its subpaths, is first parsed as a node.
    """
    requested = [(path, field.parsed_as) for field in fields for path in field.paths]

    def has_conflict(path: str, parsed_as: str) -> bool:
        return any(
            p.startswith(f"{path}.") or p == path and t != parsed_as
            for p, t in requested
        )

    def resolve(field: Field) -> str:
        return field.convert(
            *(_reparse(nodes[p], types[p], field.parsed_as) for p in field.paths)
        )

    types = {
        path: _NODE if has_conflict(path, dtype) else dtype for path, dtype in requested
    }
    bindings: dict[str, str] = {}
    nodes = _resolve_paths(node, types, bindings)
    expression = body(resolve)
    for name, parse_expr in reversed(bindings.items()):
        expression = let(name, parse_expr, expression)
    return expression


def _resolve_paths(
    node: str, types: dict[str, str], bindings: dict[str, str]
) -> dict[str, str]:
    """Map each path to its node expression, adding the required parse expressions to ``bindings``.

    A path requested along with its subpaths is parsed a second time.
    """
    outermost_paths = [
        path for path in types if not any(path.startswith(f"{p}.") for p in types)
    ]
    name = f"_parsed{len(bindings)}"
    bindings[name] = _parse(
        node, _struct_type({path: types[path] for path in outermost_paths})
    )
    nodes = {}
    for path in outermost_paths:
        nodes[path] = ".".join([name, *map(identifier, path.split("."))])
        if nested_types := _types_under_path(path, types):
            nested_nodes = _resolve_paths(nodes[path], nested_types, bindings)
            nodes.update(
                {f"{path}.{subpath}": expr for subpath, expr in nested_nodes.items()}
            )
    return nodes


def _struct_type(types: dict[str, str]) -> str:
    keys = dict.fromkeys(path.split(".")[0] for path in types)
    fields = (
        f"{identifier(k)}:{types.get(k) or _struct_type(_types_under_path(k, types))}"
        for k in keys
    )
    return f"struct<{','.join(fields)}>"


def _types_under_path(path: str, types: dict[str, str]) -> dict[str, str]:
    prefix = f"{path}."
    return {p.removeprefix(prefix): t for p, t in types.items() if p.startswith(prefix)}


def _parse(node: str, schema: str) -> str:
    type_matches = is_array(node) if schema == _NODE_LIST else is_object(node)
    return from_json(f"IF({type_matches}, {node}, NULL)", schema)


def _reparse(parsed: str, source_type: str, target_type: str) -> str:
    return parsed if source_type == target_type else _parse(parsed, target_type)


def _as_elements(parsed: str) -> str:
    return f"coalesce({parsed}, array())"


def _as_members(parsed: str) -> str:
    """Return the first map entry for each key, since the parser retains duplicate keys."""
    keys = f"array_distinct(map_keys({parsed}))"
    deduplicated = (
        f"transform({keys}, _key -> {struct(key='_key', value=f'{parsed}[_key]')})"
    )
    entries = (
        f"IF(size({keys}) < size({parsed}), {deduplicated}, map_entries({parsed}))"
    )
    return f"coalesce({entries}, array())"


def _unescape_surrogates(json: str) -> str:
    """Decode characters above U+FFFF, which the parser writes as ``\\u`` surrogate pairs.

    Escaped backslashes are temporarily replaced with a control character, which never appears
    unescaped in compact JSON.
    """
    backslashes = literal("\\\\")
    surrogate = literal("\\uD")
    parts = f"split(replace({json}, {backslashes}, chr(1)), {literal(_ESCAPED_SURROGATE_PAIR)})"
    character = "decode(unhex(substr(_part, 1, 4) || substr(_part, 7, 4)), 'UTF-16BE')"
    decoded = f"IF(_at = 0, _part, {character} || substr(_part, 11))"
    joined = f"array_join(transform({parts}, (_part, _at) -> {decoded}), '')"
    return f"IF(contains({json}, {surrogate}), replace({joined}, chr(1), {backslashes}), {json})"
