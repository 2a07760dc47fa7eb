"""Detect personal data (PII) with a span classifier trained by weak supervision.

Permissive regexes generate candidate spans. Three families of labelers vote on each one: patterns
and check digits, gazetteers, and preceding context. For each candidate type,
expectation-maximisation over all candidates in the corpus estimates labeler reliability and trains
a classifier on the span's shape, context and preceding word, which lets it learn cues that are not
in any word list. Candidate generation, voting, counting and classification all use Spark's built-in
functions, with a single pass over the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from templatelens.functions.sql import let, literal, struct
from templatelens.llm import gazetteers as known
from templatelens.llm.spans import (
    RegexScan,
    RegexSearch,
    matches_pattern,
    remove_overlapping_spans,
)
from templatelens.llm.weak_supervision import Classifier, Labeler, VotePattern, fit

MIN_PROBABILITY = 0.85
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "birthdate", "address", "name")
LABELERS = (
    "validity",
    "layout",
    "placeholder",
    "known",
    "impersonal",
    "cue",
    "impersonal_cue",
)

# Prior vote rates for each labeler type. A failed validity check vetoes the candidate.
_VALIDITY_CHECK = Labeler(if_negative=(0.7, 0, 0.3), if_positive=(0, 0, 1))
_POSITIVE_SIGNAL = Labeler(if_negative=(0, 0.95, 0.05), if_positive=(0, 0.5, 0.5))
_NEGATIVE_SIGNAL = Labeler(if_negative=(0.2, 0.8, 0), if_positive=(0.002, 0.998, 0))
_STRONG_POSITIVE_SIGNAL = Labeler(
    if_negative=(0, 0.99, 0.01), if_positive=(0, 0.5, 0.5)
)
_REQUIRED_CUE = Labeler(if_negative=(0.98, 0, 0.02), if_positive=(0.02, 0, 0.98))
_ALWAYS_ABSTAIN = Labeler(if_negative=(0, 1, 0), if_positive=(0, 1, 0))
_MAX_DRIFT = 2
_WORD_BUCKETS = 256
_AFTER_WORD_PREFIX = "after_word_"


@dataclass(frozen=True)
class _CandidatePattern:
    """A regex that generates candidate spans, with the rules used to label them.

    ``base`` and ``valid`` are SQL predicates over ``value`` and its ``digits``. The other rules
    are regexes: ``cues`` is matched against the preceding words and the rest against the value.
    """

    kind: str
    pattern: str
    cues: str
    needs: Sequence[str] = ("",)
    base: str = "false"
    valid: str | None = None
    layout: str | None = None
    known_start: str | None = None
    known_end: str | None = None
    impersonal: str | None = None
    needs_cue: bool = False


def _regex_any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_LUHN = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> CAST(digit AS INT) * (1 + place % 2)),
    0, (total, term) -> total + term - IF(term > 9, 9, 0)) % 10 = 0"""
_IBAN_CHECK = let(
    "compact",
    "replace(value, ' ')",
    """aggregate(
        split(concat(substring(compact, 5), left(compact, 4)), ''), 0,
        (rest, symbol) -> CAST(concat(rest, conv(symbol, 36, 10)) AS INT) % 97) = 1""",
)
_IS_IP = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"
)
_IS_PHONE = "length(digits) BETWEEN 8 AND 15"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OBFUSCATED_SYMBOL = r" ?[\[(]{}[\])] ?"
_NAME = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_NAME_PRECEDING_WORD = _regex_any_of(known.NAME_PRECEDING_WORDS + known.TITLES)
_PLACEHOLDER = (
    r"(?i)^\W*+(\d)(?:\W*+\1)++$|123\W?45\W?6789|^(\p{L}++) \2\b|\b(?:doe|mustermann)$"
)

_EMAIL_OPTIONS = {
    "kind": "email",
    "cues": "e-?mail|mail|contact|write|reach|courriel|correo",
    "known_end": rf"(?i)\W{_regex_any_of(known.TOP_LEVEL_DOMAINS)}$",
    "impersonal": rf"(?i)^{_regex_any_of(known.ROLE_MAILBOXES)}\b",
}
_PHONE_OPTIONS = {
    "kind": "phone",
    "cues": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|tél|teléfono",
    "layout": r"\([0-9]{2,5}\)|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$|^0[0-9](?: [0-9]{2}){4}$",
}

# The guards and possessive quantifiers don't change the matches; they keep the search linear-time.
_CANDIDATE_PATTERNS = {
    "email": _CandidatePattern(
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=["@"],
        base="true",
        valid=matches_pattern("value", r"\.[A-Za-z]{2,}+$"),
        **_EMAIL_OPTIONS,
    ),
    "spelled email": _CandidatePattern(
        pattern=rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++{_OBFUSCATED_SYMBOL.format('at')}[A-Za-z0-9-]++"
        rf"(?:(?:\.|{_OBFUSCATED_SYMBOL.format('dot')})[A-Za-z0-9-]++)++",
        needs=["[at", "(at"],
        layout=_OBFUSCATED_SYMBOL.format("dot"),
        **_EMAIL_OPTIONS,
    ),
    "ip": _CandidatePattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "ip|address|client|host|login|adresse|dirección",
        base=_IS_IP,
        valid=_IS_IP,
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
    ),
    "card": _CandidatePattern(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
        base=f"IF(length(digits) BETWEEN 16 AND 19, {_LUHN}, false)",
        valid=f"IF(length(digits) <= 19, {_LUHN}, false)",
        layout=r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})$",
        known_start=f"^{_regex_any_of(known.CARD_PREFIXES)}",
    ),
    "phone": _CandidatePattern(
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        needs=["+"],
        base=_IS_PHONE,
        valid=_IS_PHONE,
        known_start=rf"^\+{_regex_any_of(known.CALLING_CODES)}",
        **_PHONE_OPTIONS,
    ),
    "national phone": _CandidatePattern(
        pattern=r"(?=[(0-9])(?<![\w+.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ /-]?[0-9]){8,10}+)(?![ .-]?[0-9])",
        **_PHONE_OPTIONS,
    ),
    "iban": _CandidatePattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "iban|account|bank|konto|compte|cuenta",
        valid=_IBAN_CHECK,
        known_start=f"^{_regex_any_of(known.IBAN_COUNTRIES)}",
    ),
    "ssn": _CandidatePattern(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        "ssn|social security|taxpayer",
        valid=matches_pattern("digits", "^(?!000|666|9)...(?!00)..(?!0000)"),
        layout="-",
    ),
    "birthdate": _CandidatePattern(
        "birthdate",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})"
        r"(?![0-9])",
        "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
        layout=r"^(?:19|20)[0-9]{2}-|[./](?:19|20)[0-9]{2}$",
        needs_cue=True,
    ),
    "address": _CandidatePattern(
        "address",
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+(?: {_NAME}){{2,4}}+",
        "address|lives|living|resides|home|ship to|deliver to",
        known_end=rf" {_regex_any_of(known.STREET_TYPES)}\b",
    ),
    "name": _CandidatePattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_NAME_PRECEDING_WORD} ){_NAME}(?: \p{{Lu}}\.)?(?: {_NAME}){{1,2}}+",
        "|".join([*known.TITLES, "name|dear|contact|signed|patient|nom|nombre"]),
        layout=r" \p{Lu}\. ",
        known_start=f"^{_regex_any_of(known.GIVEN_NAMES)}[ -]",
        known_end=f"[ -]{_regex_any_of(known.FAMILY_NAMES)}$",
        impersonal=rf"\b{_regex_any_of(known.IMPERSONAL_WORDS)}\b",
    ),
}


class PersonalDataScan:
    """Candidate spans in a corpus and the ``classifiers`` trained on them, one per candidate type.

    Each classifier's rates and reliabilities follow the order of :data:`LABELERS`.
    """

    def __init__(self, docs_df: DataFrame):
        self._scan = RegexScan(
            docs_df, [_build_search(*entry) for entry in _CANDIDATE_PATTERNS.items()]
        )
        # Safe to collect: each type has at most 128 vote and 2,072 feature combinations.
        counts = (
            self._scan.facts.groupBy("proposer", "votes", "features").count().collect()
        )
        self.classifiers: dict[str, Classifier] = {}
        for name, spec in _CANDIDATE_PATTERNS.items():
            vote_patterns = [
                VotePattern(*row[1:]) for row in counts if row.proposer == name
            ]
            priors = [rates for _, rates in _build_labelers(spec)]
            self.classifiers[name] = fit(
                vote_patterns,
                priors,
                _MAX_DRIFT,
                lambda feature: _AFTER_WORD_PREFIX in feature,
            )

    def scored(self) -> DataFrame:
        """Return all candidates with ``proposer``, ``votes``, ``features`` and ``probability``."""
        cases = " ".join(
            f"WHEN {literal(name)} THEN {classifier.probability_sql('votes', 'features')}"
            for name, classifier in self.classifiers.items()
        )
        return self._scan.spans.selectExpr(
            "*", f"CASE proposer {cases} END AS probability"
        )

    def findings(self, min_probability: float = MIN_PROBABILITY) -> DataFrame:
        """See :func:`find_personal_data`."""
        accepted_df = self.scored().filter(
            f"is_base OR probability >= {min_probability}"
        )
        return self._scan.by_document(
            remove_overlapping_spans(accepted_df), "kind", "is_base", "probability"
        )


def find_personal_data(
    docs_df: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, ordered by ``start`` and exclusive ``end``.

    Spans flagged ``is_base`` are kept regardless of ``probability``: email addresses, IPv4
    addresses, numbers of 16 to 19 digits that pass the Luhn check, and phone numbers of 8 to 15
    digits after a plus sign. The classifier adds spans of any of :data:`KINDS` that reach
    ``min_probability`` and don't overlap a base span. It never adds a span that fails checksum or
    range validation.

    Null and empty texts have no spans, long texts are scanned in full, and rows with null or
    duplicate ids are scanned normally. An empty table produces an empty result.
    """
    return PersonalDataScan(docs_df).findings(min_probability)


def _build_search(name: str, spec: _CandidatePattern) -> RegexSearch:
    attributes_expr = struct(
        proposer=literal(name),
        kind=literal(spec.kind),
        is_base=spec.base,
        votes=f"array({', '.join(vote for vote, _ in _build_labelers(spec))})",
        features=_build_features(),
    )
    digits_expr = "regexp_replace(value, '[^0-9]', '')"
    return RegexSearch(
        spec.pattern,
        let("digits", digits_expr, attributes_expr),
        spec.needs,
        context_words=4,
    )


def _build_labelers(spec: _CandidatePattern) -> list[tuple[str, Labeler]]:
    """Return the SQL vote expression and prior rates for each of :data:`LABELERS`."""

    def build_regex_labeler(
        column: str, pattern: str | None, vote: int
    ) -> tuple[str, Labeler]:
        if not pattern:
            return "0", _ALWAYS_ABSTAIN
        return f"IF({matches_pattern(column, pattern)}, {vote}, 0)", (
            _POSITIVE_SIGNAL if vote > 0 else _NEGATIVE_SIGNAL
        )

    def build_cue_pattern(cues: str) -> str:
        return rf"(?iU)\b(?:{cues})(?:\W++\w++){{0,2}}\W*+$"

    # The two gazetteers are too correlated to treat as independent, so they share one vote.
    gazetteer_patterns = [
        pattern for pattern in (spec.known_start, spec.known_end) if pattern
    ]
    is_known = (
        " AND ".join(
            matches_pattern("value", pattern) for pattern in gazetteer_patterns
        )
        or "false"
    )
    has_cue = matches_pattern("before", build_cue_pattern(spec.cues))
    no_cue_vote, cue_prior = (
        (-1, _REQUIRED_CUE) if spec.needs_cue else (0, _STRONG_POSITIVE_SIGNAL)
    )
    labelers = {
        "validity": (
            (f"IF({spec.valid}, 1, -1)", _VALIDITY_CHECK)
            if spec.valid
            else ("0", _ALWAYS_ABSTAIN)
        ),
        "layout": build_regex_labeler("value", spec.layout, 1),
        "placeholder": build_regex_labeler("value", _PLACEHOLDER, -1),
        "known": (
            f"IF({is_known}, 1, 0)",
            (_ALWAYS_ABSTAIN, _POSITIVE_SIGNAL, _STRONG_POSITIVE_SIGNAL)[
                len(gazetteer_patterns)
            ],
        ),
        "impersonal": build_regex_labeler("value", spec.impersonal, -1),
        "cue": (f"IF({has_cue}, 1, {no_cue_vote})", cue_prior),
        "impersonal_cue": build_regex_labeler(
            "before", build_cue_pattern(_regex_any_of(known.IMPERSONAL_CUES)), -1
        ),
    }
    return [labelers[name] for name in LABELERS]


def _build_features() -> str:
    last_word_pattern = r"(?<!\p{L})(\p{L}++),? \z"
    bucket_expr = f"pmod(xxhash64(lower(regexp_extract(before, {literal(last_word_pattern)}, 1))), {_WORD_BUCKETS})"
    features = (
        "IF(length(value) > 16, 'long', 'short')",
        f"IF({matches_pattern('value', '^[^ .-]*+[ .-]++[^ .-]++[ .-]')}, 'many_groups', 'few_groups')",
        f"""CASE
            WHEN {matches_pattern("before", r"[:=]\s?\z")} THEN 'after_label'
            WHEN {matches_pattern("before", r"(?:^|[.!?\n])\s?\z")} THEN 'opens_sentence'
            WHEN {matches_pattern("before", last_word_pattern)} THEN concat('{_AFTER_WORD_PREFIX}', {bucket_expr})
            ELSE 'after_symbol' END""",
        f"IF({matches_pattern('after', r'^(?:[,.;!?)\n]|$)')}, 'closes_clause', 'inside_clause')",
    )
    return f"array({', '.join(features)})"
