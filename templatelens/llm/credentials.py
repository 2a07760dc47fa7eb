"""Scan texts for secrets, including credentials made up of several separate matches.

A user name, a random-looking string or a host is a weak match: harmless alone and far too common to
report. It is reported only when a complementary match (its *partner*) appears in the same scope: a
secret pairs with an identifier or an endpoint. One window pass in each direction over a scope finds
every match's nearest partner, which avoids a pairwise self-join however many matches a text has.
Because the distance is unlimited by default, a weak match must look like a config setting rather
than prose or a link in prose. Everything runs on Spark's built-in functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import literal, struct
from templatelens.llm.spans import (
    RegexScan,
    RegexSearch,
    matches_pattern,
    remove_overlapping_spans,
)

BASE_KINDS = ("assign", "access", "hex")
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "user": "identifier",
    "password": "secret",
    "random": "secret",
    "endpoint": "endpoint",
}
KINDS = tuple(ROLES)


class _CredentialPattern(NamedTuple):
    kind: str
    pattern: str
    needs: Sequence[str] = ("",)
    holds_if: str = "true"
    context_words: int = 0
    skip: str = "0"


# A key starts a line or follows a brace, comma or semicolon, and may be indented or quoted.
_KEY_START = r"""(?:\A|[\n{,;])[ -]*+["']?[\w.-]*"""
# A name, a colon and one plain word.
_PROSE_VALUE = r"(?U)\A[^:=]*+:\W*+\p{L}++\W*+\z"


def _build_setting_pattern(kind: str, key_names: str) -> _CredentialPattern:
    """Build a pattern for an assignment to one of ``key_names``, alone or as a longer key's suffix.

    A colon followed by a plain word is treated as prose, unless the name is in a key position.
    """
    pattern = rf"""(?i)(?<![a-z0-9])(?:{key_names})["']? *+[:=] *+["']?[^\s"';,]++"""
    is_key = f"{matches_pattern('before', _KEY_START + r'\z')} AND NOT {matches_pattern('value', r'[.!?]\z')}"
    return _CredentialPattern(
        kind,
        pattern,
        [":", "="],
        f"NOT {matches_pattern('value', _PROSE_VALUE)} OR {is_key}",
        8,
    )


_ASSIGNMENT = (
    r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
_HAS_LONG_VALUE = f"length(regexp_extract(value, {literal(_ASSIGNMENT)}, 1)) >= 6"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]++)?+(?![^\s/@]*+@)"
# Random strings switch between uppercase, lowercase and digits far more often than names do.
_LOOKS_RANDOM = f"{matches_pattern('value', '[0-9]')} AND 3 * regexp_count(value, '[A-Z]+|[a-z]+|[0-9]+') >= length(value)"
# An HTTP(S) URL is an endpoint only if it has a user or port, is assigned or is passed to curl/wget.
_HTTP_PREFIX = r"(?i)https?://\z"
_URL_USAGE_CONTEXT = (
    rf"""(?:=|{_KEY_START}["']?:|\b(?:curl|wget) .*) ?["']?{_HTTP_PREFIX}"""
)
_IS_ENDPOINT = f"{matches_pattern('value', '[@:]')} OR NOT {matches_pattern('before', _HTTP_PREFIX)} OR {matches_pattern('before', _URL_USAGE_CONTEXT)}"

_CREDENTIAL_PATTERNS = (
    _CredentialPattern("assign", _ASSIGNMENT, [":", "="], _HAS_LONG_VALUE),
    _CredentialPattern("access", "AKIA[A-Z0-9]{16,}", ["AKIA"]),
    _CredentialPattern("hex", "[0-9a-f]{24,}"),
    _build_setting_pattern(
        "user",
        "user(?:_?name|[_ ]?id)?|uid|login|(?:client|app|key|account)_?(?:s?id|name)",
    ),
    _CredentialPattern("user", "ASIA[A-Z0-9]{16,}", ["ASIA"]),
    _CredentialPattern("user", r"(?<=://)[^\s:/@]++(?=:[^\s/@]++@)", ["://"]),
    _build_setting_pattern(
        "password",
        "pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:account|access|api)?key",
    ),
    _CredentialPattern(
        "password",
        r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)",
        ["://"],
        skip="instr(value, ':')",
    ),
    _CredentialPattern("random", r"[\w+/-]{20,}+={0,2}", holds_if=_LOOKS_RANDOM),
    _build_setting_pattern("endpoint", "host(?:_?name)?|server|endpoint|data source"),
    _CredentialPattern(
        "endpoint",
        r"(?<=://)(?:[^\s/@]*+@)?+" + _HOST,
        ["://"],
        _IS_ENDPOINT,
        context_words=8,
        skip="instr(value, '@')",
    ),
    # A scope ends at a blank line, a [section] heading, or a line of dashes or backticks.
    _CredentialPattern("border", r"\n[ \t\r]*+(?=\n|\[[^\]\n]++\]|---|```)"),
)


def find_secrets(docs: DataFrame, reach_chars: int | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, ordered by ``start`` and exclusive ``end``.

    Spans with ``is_base`` set are always reported. Their ``kind`` is ``assign`` (a password,
    secret, token or API key set to six or more characters), ``access`` (an access key id) or
    ``hex`` (24 or more hexadecimal digits). The weak kinds ``user``, ``password``, ``random`` and
    ``endpoint`` must not overlap a base span, and need a partner in their ``scope``, at any
    distance unless ``reach_chars`` limits it. ``partner_start`` is the start offset of the nearest
    partner; ties go to the earliest one.

    Null and empty texts have no spans, long texts are not truncated, and rows with null or
    duplicate ids are scanned like any other. Empty input returns an empty result.
    """
    if reach_chars is not None and reach_chars < 1:
        raise ValueError("reach_chars must be positive")
    scan = RegexScan(docs, [_build_search(rule) for rule in _CREDENTIAL_PATTERNS])
    scope = (
        "count_if(role = 'border') OVER (PARTITION BY row_id ORDER BY start) AS scope"
    )
    candidates = (
        scan.spans.filter("holds").selectExpr("*", scope).filter("role <> 'border'")
    )
    linked_spans = _with_nearby_matches(
        remove_overlapping_spans(candidates), reach_chars
    )
    findings = linked_spans.filter("is_base OR partner_start IS NOT NULL")
    return scan.by_document(
        findings, "kind", "role", "is_base", "scope", "partner_start"
    )


def _build_search(rule: _CredentialPattern) -> RegexSearch:
    attributes = struct(
        kind=literal(rule.kind),
        role=literal(ROLES.get(rule.kind, rule.kind)),
        is_base=str(rule.kind in BASE_KINDS),
        holds=rule.holds_if,
    )
    return RegexSearch(
        rule.pattern, attributes, rule.needs, rule.context_words, rule.skip
    )


def _with_nearby_matches(spans: DataFrame, max_distance: int | None) -> DataFrame:
    """Add ``partner_start``, the start offset of each span's nearest partner in its scope.

    The search runs backward from a span's start for an end, and forward from its end for a start.
    Overlapping spans are therefore never paired, so a piece of text cannot be its own partner.
    """

    def find_partner(boundary_filter: str, distance: str, order: str) -> str:
        # At the same position, ends precede starts so that adjacent spans can be partners.
        window = (
            f"OVER (PARTITION BY row_id, scope ORDER BY position {order}, is_start {order} "
            "ROWS UNBOUNDED PRECEDING)"
        )
        candidate = struct(distance=distance, start="start")
        nearest_secret, nearest_non_secret = (
            f"min(IF({boundary_filter} AND role {op} 'secret', {candidate}, NULL)) {window}"
            for op in ("=", "<>")
        )
        return f"IF(role = 'secret', {nearest_non_secret}, {nearest_secret})"

    preceding = find_partner("NOT is_start", "-end", "ASC")
    following = find_partner("is_start", "start", "DESC")
    gap = "partner.distance + IF(is_start, start, -end)"
    is_partner = (
        "partner IS NOT NULL" if max_distance is None else f"{gap} <= {max_distance}"
    )
    nearest = F.expr(f"min(struct({gap}, partner.start)) FILTER (WHERE {is_partner})")
    return (
        spans.selectExpr("*", "explode(array(true, false)) AS is_start")
        .selectExpr("*", "IF(is_start, start, end) AS position")
        .selectExpr("*", f"IF(is_start, {preceding}, {following}) AS partner")
        .groupBy(*spans.columns)
        .agg(nearest.start.alias("partner_start"))
    )
