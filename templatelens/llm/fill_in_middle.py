"""Apply the fill-in-the-middle (FIM) transform so that a left-to-right model learns infilling.

This follows Bavarian et al., "Efficient training of language models to fill in the middle" (2022).
A document is split at two random unit boundaries, which its :mod:`~templatelens.llm.rank_index`
converts to exact byte offsets, and its middle is moved to the end. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import let, literal, alias_expressions, struct, unpack
from templatelens.llm.draws import random_draws
from templatelens.llm.rank_index import bytes_before, rank_index
from templatelens.llm.tasks import text_or_empty

# The order of the parts in each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


@dataclass(frozen=True)
class InfillingConfig:
    """The seed, FIM rate, share of FIM documents in suffix-first (SPM) format, and markers."""

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100")
        markers = (self.prefix, self.suffix, self.middle)
        tails = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        if any(marker in other for marker, other in permutations(markers, 2)) or any(
            marker.startswith(tail) for marker, tail in product(markers, tails)
        ):
            raise ValueError(
                "markers must not hold or overlap each other, or no text is restored"
            )

    def marker(self, part: str) -> str:
        """Return the marker that precedes ``part``, as a SQL literal."""
        return literal(getattr(self, part))


def index_units(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and its rank ``index``; can be saved and reused across seeds."""
    return docs.select(
        "doc_id", text_or_empty("text").alias("text"), rank_index("text").alias("index")
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return the FIM-transformed ``text`` and its ``form`` for each row of ``docs``.

    ``n_units`` is the number of units in the original text. ``prefix_chars`` and ``middle_chars``
    are part lengths in code points; any part may be empty. A text that is not sampled, is null or
    empty, or contains a marker keeps the form ``plain`` and has no parts; null becomes an empty
    string. Texts are never truncated. Sampling depends only on the seed and the id, so duplicate
    rows and reruns give the same result, and all null ids share the same random values. Empty input
    returns an empty result.
    """
    return rearrange(index_units(docs), config)


def rearrange(
    indexed_docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply :func:`fill_in_middle` to the output of :func:`index_units`, using only built-ins."""
    ranks = ", ".join(f"draws[{i}] % (index.n_units + 1)" for i in (0, 1))
    has_marker = " OR ".join(
        f"contains(text, {config.marker(part)})" for part in FORMS["psm"]
    )
    split_plan = struct(
        form=f"""CASE
            WHEN text = '' OR draws[2] % 100 >= {config.percent} OR {has_marker} THEN 'plain'
            WHEN draws[3] % 100 < {config.spm_percent} THEN 'spm' ELSE 'psm' END""",
        first_cut=bytes_before("index", f"least({ranks})"),
        second_cut=bytes_before("index", f"greatest({ranks})"),
    )
    parts = alias_expressions(
        prefix="string(substr(binary(text), 1, first_cut))",
        middle="string(substr(binary(text), first_cut + 1, second_cut - first_cut))",
        suffix="string(substr(binary(text), second_cut + 1))",
    )
    when_clauses = (
        f"WHEN '{form}' THEN {' || '.join(f'{config.marker(part)} || {part}' for part in order)}"
        for form, order in FORMS.items()
    )
    return (
        indexed_docs.selectExpr("doc_id", "text", "index")
        .selectExpr(
            "*",
            unpack(let("draws", random_draws(config.seed, "doc_id", 4), split_plan)),
        )
        .selectExpr("*", *parts)
        .selectExpr(
            "doc_id",
            "index.n_units",
            "form",
            *alias_expressions(
                prefix_chars="IF(form = 'plain', NULL, bigint(length(prefix)))",
                middle_chars="IF(form = 'plain', NULL, bigint(length(middle)))",
                text=f"CASE form {' '.join(when_clauses)} ELSE text END",
            ),
        )
    )


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text using only a row's transformed ``text`` and its ``form``."""

    def extract_part(name: str, order: tuple[str, ...]) -> str:
        rest = f"split_part(text, {config.marker(name)}, 2)"
        next_parts = order[order.index(name) + 1 :]
        return (
            f"split_part({rest}, {config.marker(next_parts[0])}, 1)"
            if next_parts
            else rest
        )

    when_clauses = (
        f"WHEN '{form}' THEN {' || '.join(extract_part(n, order) for n in ('prefix', 'middle', 'suffix'))}"
        for form, order in FORMS.items()
    )
    return F.expr(f"CASE form {' '.join(when_clauses)} ELSE text END")
