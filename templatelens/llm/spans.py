"""Find pattern matches with their positions, using only Spark's built-in functions.

Texts are searched once, in the task that reads them. Only a few numbers per match are staged and
shuffled, never the matched text, so a scan for sensitive data does not persist a copy of it. All
matches of a text are processed in one task, in time linear in the number of matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import let, literal, struct
from templatelens.session import stage


@dataclass(frozen=True)
class RegexSearch:
    """A search for the leftmost, non-overlapping matches of ``pattern``.

    The pattern must not match the empty string. ``facts`` is an SQL struct expression that can
    reference the matched ``value``, the character ``after`` it, and the ``context_words`` words
    ``before`` it, going back no further than the previous match. In ``before``, each whitespace run
    is collapsed to a line feed if it contains one, otherwise to a space. The span excludes the
    first ``skip`` characters of the value. ``needs`` is a prefilter: texts that contain none of
    its strings are not searched.
    """

    pattern: str
    facts: str
    needs: Sequence[str] = ("",)
    context_words: int = 0
    skip: str = "0"


class RegexScan:
    """Runs regex searches over the ``text`` column of ``docs``. Null text has no matches."""

    def __init__(self, docs: DataFrame, searches: Sequence[RegexSearch]):
        texts = docs.selectExpr("doc_id", "coalesce(CAST(text AS STRING), '') AS text")
        matches = ", ".join(
            _matches_expr(i, search) for i, search in enumerate(searches)
        )
        # Staging makes the row ids stable. They distinguish rows with a null or duplicate doc_id.
        self._rows = stage(
            texts.selectExpr(
                "monotonically_increasing_id() AS row_id",
                "doc_id",
                f"concat({matches}) AS found",
            )
        )

    @property
    def facts(self) -> DataFrame:
        """The ``facts`` fields of every match. Avoids the shuffle needed to compute positions."""
        return self._rows.selectExpr("inline(found.facts)")

    @property
    def spans(self) -> DataFrame:
        """Every match's ``row_id``, ``start``, exclusive ``end`` (in code points) and facts."""
        end = "sum(advance) OVER (PARTITION BY row_id, search ORDER BY ordinal)"
        return (
            self._rows.selectExpr("row_id", "inline(found)")
            .repartition("row_id")
            .selectExpr(
                "row_id", f"{end} - length AS start", f"{end} AS end", "facts.*"
            )
        )

    def by_document(self, spans: DataFrame, *fields: str) -> DataFrame:
        """Return each row's ``doc_id`` and sorted ``spans`` array of (start, end, ``fields``)."""
        span_list = F.sort_array(
            F.collect_list(F.struct("start", "end", *fields))
        ).alias("spans")
        return self._rows.join(
            spans.groupBy("row_id").agg(span_list), "row_id", "left"
        ).selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def remove_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all ``is_base`` spans and drop any other span that overlaps one of them."""
    window = "OVER (PARTITION BY row_id ORDER BY start {}, is_base DESC ROWS UNBOUNDED PRECEDING)"
    overlaps_prev = f"max(IF(is_base, end, NULL)) {window.format('ASC')} > start"
    overlaps_next = f"min(IF(is_base, start, NULL)) {window.format('DESC')} < end"
    return (
        spans.selectExpr(
            "*", f"coalesce({overlaps_prev} OR {overlaps_next}, false) AS _overlaps"
        )
        .filter("is_base OR NOT _overlaps")
        .drop("_overlaps")
    )


def matches_pattern(text: str, pattern: str) -> str:
    """Build an SQL predicate that tests the expression ``text`` for a match of ``pattern``."""
    return f"{text} RLIKE {literal(pattern)}"


def _matches_expr(search_index: int, search: RegexSearch) -> str:
    """Build the SQL expression for a search's array of match structs.

    A match's end offset is the cumulative length of all gaps and matches up to and including it.
    """
    pattern = literal(search.pattern)
    facts = let("after", "left(gaps[i + 1], 1)", search.facts)
    match = struct(
        search=str(search_index),
        ordinal="i",
        advance="length(gaps[i]) + length(value)",
        length=f"length(value) - {search.skip}",
        facts=let("before", _last_words_expr("gaps[i]", search.context_words), facts),
    )
    matches = let(
        "gaps", f"split(text, {pattern})", f"transform(hits, (value, i) -> {match})"
    )
    prefilter = " OR ".join(
        f"contains(text, {literal(substring)})" for substring in search.needs
    )
    hits = f"IF({prefilter}, regexp_extract_all(text, {pattern}, 0), array())"
    return let("hits", hits, f"IF(size(hits) > 0, {matches}, array())")


def _last_words_expr(text: str, n_words: int) -> str:
    """Build SQL that extracts the last ``n_words`` words of ``text`` and collapses whitespace.

    The text is reversed because a regex can only be anchored cheaply at the start.
    """
    if not n_words:
        return "''"
    pattern = literal(rf"(?U)\A(?:\W*+\w++){{0,{n_words}}}+\W*+")
    last_words = f"reverse(regexp_extract(reverse({text}), {pattern}, 0))"
    collapsed = f"regexp_replace({last_words}, {literal(r'(?U)[^\S\n]++')}, ' ')"
    return f"regexp_replace({collapsed}, {literal(r' ?\n\s*+')}, chr(10))"
