"""Small synthetic corpora for tests."""

import random

_SYLLABLES = "ka lo mi ne ru sa ti vo an el or üb ñe".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "s")
]

# Covers null, empty and blank text, all kinds of whitespace, and characters of up to four bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÄRGER İstanbul ǅ  ẞ",
    "no\u00a0break\u2003wide\x1cunit\x85next \u00a0 \u3000 end",
    "😀 a😀b  漢字かな\n\n\ttab\r\nnul\x00byte",
    "it's <|endoftext|> they'll  <|endoftext|>\n\n  x ",
]

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """
    row row_key row_id copies score kept n_words fingerprint size group stratum spans best host
    is_repeated n_tokens distance
""".split()


def generate_prose(seed, n_words=120):
    """Generate random sentences with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    weights = [1 / (rank + 5) for rank in range(len(_VOCABULARY))]
    words = rng.choices(_VOCABULARY, weights, k=n_words)
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    )
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return df.repartition(partitions).selectExpr("*", *extra_columns)


def make_edge_case_rows(first_id=1000):
    """Build rows of edge-case texts, including a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[3],
        (first_id + 4, "same id, other text"),
        (None, "no id"),
        (None, None),
    ]
