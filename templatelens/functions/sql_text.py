"""Extract the tables that SQL text reads and writes, without a full parser.

Each statement is tokenized, and a single ``aggregate`` over the tokens tracks whether a table list
is being parsed at each parenthesis level. Comments and string literals are stripped first, so
dynamic SQL is not detected. Common table expressions (CTEs), aliases, table functions, variables
and temporary tables are excluded. CTEs and aliases are scoped to their statement, which ends at
its semicolon.
"""

from templatelens.functions.arrays import flat_map
from templatelens.functions.sql import let, literal, literals, struct
from templatelens.functions.text import fold

# Placeholder for a part of the text that is known only at run time.
UNKNOWN_PLACEHOLDER = "_@unknown@_"

_QUOTED = r'\[(?:[^\]]++|\]\])*+\]|"(?:[^"]++|"")*+"'
_WORD = r"[\p{L}_][\p{L}\p{M}\p{N}_$#@]*+"
_IDENTIFIER = rf"(?:{_QUOTED}|{_WORD})"
_NAME = rf"[#@]*+{_IDENTIFIER}(?:\s*+\.[\s.]*+{_IDENTIFIER})*+"
_NAME_PART = rf"\.\s*+({_IDENTIFIER}?)"
_STATEMENT = rf"(?:{_QUOTED}|[^;])++"
_TOKEN = rf"{_NAME}|\w++|\S"

_LINE_COMMENT_OR_STRING = r"--[^\n]*+|'[^']*+'"
_COMMENT_START = r"/\*(?:[^*/]++|\*(?!/)|/(?!\*))*+"
_FLAT_COMMENT = rf"{_COMMENT_START}(?:\*/|\z)"
_OUTER_COMMENT_START = rf"{_COMMENT_START}(?=/\*)"
_FIRST_INNER_COMMENT = (
    rf"\A((?:{_QUOTED}|{_LINE_COMMENT_OR_STRING}|{_FLAT_COMMENT}|[^/]|/(?!\*))*+(?:{_OUTER_COMMENT_START})++)"
    + _FLAT_COMMENT
)
_NOISE = rf"(?i)({_QUOTED})|{_LINE_COMMENT_OR_STRING}|{_FLAT_COMMENT}|\bTOP\s*+\([^()]*+\)(?:\s*+PERCENT\b)?+"
_CTE_DEFINITION = (
    rf"(?i)(?:\bWITH\b(?:\s++RECURSIVE\b)?+|,)\s*+({_IDENTIFIER})\s*+(?:\([^()]*+\))?+\s*+AS\s*+\("
    rf"|{_QUOTED}"
)

# SQL keywords, grouped by effect. Keywords that are followed by a write target:
_WRITE_KEYWORDS = "DELETE INSERT INTO MERGE TABLE TRUNCATE UPDATE".split()
# Keywords that may appear between a write keyword and its target:
_MODIFIER_KEYWORDS = "ALL EXISTS IF NOT OVERWRITE".split()
# Keywords that end a table list:
_CLAUSE_KEYWORDS = """ALTER BEGIN CREATE DECLARE DROP EXCEPT EXEC EXECUTE GROUP HAVING INTERSECT LIMIT
    OPTION ORDER OUTPUT QUALIFY RETURNING SELECT SET UNION VALUES WHERE WINDOW""".split()
# Other keywords that can follow a table, and so are neither a table nor an alias:
_CONNECTIVE_KEYWORDS = (
    """CROSS ELSE END FOR FROM FULL INNER JOIN LATERAL LEFT ON OUTER RIGHT USING WHEN
    WITH""".split()
)
# Functions with FROM among their arguments, and table hints that look like arguments:
_FUNCTIONS_WITH_FROM = "EXTRACT OVERLAY SUBSTRING TRIM".split()
_TABLE_HINTS = (
    "HOLDLOCK INDEX NOLOCK READPAST READUNCOMMITTED TABLOCK TABLOCKX UPDLOCK".split()
)


def table_references(sql: str) -> str:
    """Return the distinct ``(access, table_catalog, table_schema, table_name)`` used in ``sql``.

    ``access`` is ``read`` or ``write``. Name parts are case-folded, and null if they are omitted or
    contain :data:`UNKNOWN_PLACEHOLDER`. Only UPDATE and DELETE can refer to their target by alias.
    """
    sources = "filter(_found, _f -> _f.access = 'read' AND _f.alias = upper(_one.text))"
    resolved_name = (
        f"coalesce(IF(_one.may_be_alias, get({sources}, 0).text, NULL), _one.text)"
    )
    name_parts = f"regexp_extract_all(concat('.', _name), {literal(_NAME_PART)}, 1)"
    candidate = struct(
        access="_one.access",
        text="_name",
        pieces=f"transform({name_parts}, _p -> {_unquote('_p')})",
    )
    candidates = f"transform(_found, _one -> {let('_name', resolved_name, candidate)})"
    is_table = f"""NOT (
        _m.text RLIKE '^[#@]' OR size(_m.pieces) = 1 AND array_contains(_defined, _m.pieces[0]))"""
    reference = struct(
        access="_m.access",
        table_catalog=_name_part(-3),
        table_schema=_name_part(-2),
        table_name=_name_part(-1),
    )
    cte_names = (
        f"array_remove(regexp_extract_all(_sql, {literal(_CTE_DEFINITION)}, 1), '')"
    )
    references = f"transform(filter({candidates}, _m -> {is_table}), _m -> {reference})"
    references = let("_found", f"array_distinct({_extract_table_names()})", references)
    references = let(
        "_defined", f"transform({cte_names}, _p -> {_unquote('_p')})", references
    )
    references = let(
        "_words", "transform(_tokens, _token -> upper(_token))", references
    )
    references = let(
        "_tokens", f"regexp_extract_all(_sql, {literal(_TOKEN)}, 0)", references
    )
    statements = f"regexp_extract_all({_strip_noise(sql)}, {literal(_STATEMENT)}, 0)"
    return f"array_distinct({flat_map(statements, '_sql', references)})"


def _strip_noise(sql: str) -> str:
    """Strip comments, strings and ``TOP (...)``, first removing nested comments one at a time."""
    outer_starts = f"regexp_extract_all({sql}, {literal(_OUTER_COMMENT_START)}, 0)"
    strip_inner = f"regexp_replace(_text, {literal(_FIRST_INNER_COMMENT)}, '$1 ')"
    flattened = f"aggregate({outer_starts}, {sql}, (_text, _nesting) -> {strip_inner})"
    return f"regexp_replace({flattened}, {literal(_NOISE)}, '$1 ')"


def _extract_table_names() -> str:
    """Return ``(access, text, alias, may_be_alias)`` for every table name in ``_tokens``.

    In the parser state, ``lists`` is a stack with an entry for the statement and each open
    parenthesis: the access type of the table list being parsed at that level, if any. ``due`` is
    the access type of the next expected table.
    """

    def peek(offset: int) -> str:
        return f"coalesce(get(_words, _i + {offset}), '')"

    def token_in(offset: int, keywords: list[str]) -> str:
        return f"{peek(offset) if offset else '_word'} IN ({literals(keywords)})"

    def state(
        stack: str = "_s.lists", pending: str = "NULL", tables: str = "_s.found"
    ) -> str:
        return struct(lists=stack, due=f"string({pending})", found=tables)

    def replace_top(access: str) -> str:
        return f"array_append(slice(_s.lists, 1, size(_s.lists) - 1), string({access}))"

    stack_top = "element_at(_s.lists, -1)"
    pending_read = "nullif(_s.due, 'write')"
    new_level = f"IF({token_in(-1, _FUNCTIONS_WITH_FROM)}, 'function', {pending_read})"
    is_non_table_from = f"""_word = 'FROM' AND ({stack_top} = 'function' OR {peek(-1)} = 'DISTINCT'
        OR 'FETCH' IN ({peek(-1)}, {peek(-2)}))"""
    is_non_table_write = (
        f"{token_in(-1, ['FOR', 'ON'])} OR {token_in(1, ['STATISTICS', '('])}"
    )
    starts_target_list = f"_word = 'TRUNCATE' OR _word = 'TABLE' AND {token_in(-1, ['DROP', 'TRUNCATE'])}"
    is_call = f"_s.due = 'read' AND {peek(1)} = '(' AND NOT {token_in(2, _TABLE_HINTS)}"
    is_table = f"""_s.due IS NOT NULL AND _word RLIKE {literal(f"^{_NAME}")}
        AND NOT ({token_in(0, _CONNECTIVE_KEYWORDS)} OR {is_call})"""
    command = f"IF({peek(-1)} = 'FROM', {peek(-2)}, {peek(-1)})"
    table = struct(
        access="_s.due",
        text="_tokens[_i]",
        alias=f"IF({peek(1)} = 'AS', {peek(2)}, {peek(1)})",
        may_be_alias=f"_s.due = 'write' AND {command} IN ('UPDATE', 'DELETE')",
    )
    transition = f"""CASE
        WHEN _word = '(' THEN {state(f"array_append(_s.lists, {new_level})", pending_read)}
        WHEN _word = ')' THEN {state("slice(_s.lists, 1, greatest(size(_s.lists) - 1, 1))")}
        WHEN _word = ',' THEN {state(pending=f"nullif({stack_top}, 'function')")}
        WHEN _s.due = 'write' AND {token_in(0, [*_MODIFIER_KEYWORDS, "FROM"])} THEN _s
        WHEN {is_non_table_from} THEN {state()}
        WHEN _word IN ('FROM', 'JOIN') OR _word = 'USING' AND {peek(1)} <> '('
            THEN {state(replace_top("'read'"), "'read'")}
        WHEN {token_in(0, _WRITE_KEYWORDS)} THEN IF({is_non_table_write},
            {state()}, {state(replace_top(f"IF({starts_target_list}, 'write', NULL)"), "'write'")})
        WHEN {token_in(0, _CLAUSE_KEYWORDS)} OR _word = 'FOR' AND {token_in(1, ["JSON", "XML"])}
            THEN {state(replace_top("NULL"))}
        WHEN {is_table} THEN {state(tables=f"array_append(_s.found, {table})")}
        ELSE {state()} END"""
    initial_state = """CAST(struct(array(NULL), NULL, array()) AS struct<lists: array<string>, due: string,
        found: array<struct<access: string, text: string, alias: string, may_be_alias: boolean>>
    >)"""
    indices = "transform(_words, (_word, _i) -> _i)"
    return f"aggregate({indices}, {initial_state}, (_s, _i) -> {let('_word', '_words[_i]', transition)}).found"


def _unquote(identifier: str) -> str:
    inner = f"substr({identifier}, 2, length({identifier}) - 2)"
    return fold(f"""CASE
        WHEN startswith({identifier}, '[') THEN replace({inner}, ']]', ']')
        WHEN startswith({identifier}, '"') THEN replace({inner}, '""', '"')
        ELSE {identifier} END""")


def _name_part(position_from_end: int) -> str:
    part = f"try_element_at(_m.pieces, {position_from_end})"
    return f"IF({part} = '' OR contains({part}, {literal(UNKNOWN_PLACEHOLDER)}), NULL, {part})"
