"""Tests for learned index boundary lookups and fill-in-the-middle (FIM) round trips."""

import hashlib
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from templatelens.llm import jobs
from templatelens.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    index_units,
    rearrange,
    restore_text,
)
from templatelens.llm.rank_index import bytes_before, rank_index
from templatelens.session import stage
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_prose

UNIT_PATTERN = re.compile("[A-Za-z]+|[^A-Za-z]")
SKEWED_TEXT = (
    "x" * 5000 + "." * 3000 + "😀" * 700 + " ".join("y" * n for n in range(300))
)
ROWS = [
    *((doc_id, generate_prose(doc_id, 30)) for doc_id in range(-5, 120)),
    *((doc_id, "<P<S<M>>"[: doc_id % 6] + " P> <") for doc_id in range(200, 240)),
    (300, "holds a <S> marker"),
    (301, SKEWED_TEXT),
    (302, generate_prose(1, 200_000)),
    (303, "@[`{AZaz"),
    *make_edge_case_rows(),
]


def build_reference_example(doc_id, text, config):
    text = text or ""
    units = UNIT_PATTERN.findall(text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hashes = [
        int(digest.hexdigest()[start : start + 8], 16) for start in (0, 8, 16, 24)
    ]
    markers = (config.prefix, config.suffix, config.middle)
    if (
        not text
        or any(marker in text for marker in markers)
        or hashes[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    parts = [config.prefix + prefix, config.suffix + suffix]
    form = "spm" if hashes[3] % 100 < config.spm_percent else "psm"
    output = "".join(parts[::-1] if form == "spm" else parts) + config.middle + middle
    return doc_id, len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize(
    "settings",
    [InfillingConfig(), InfillingConfig(7, 100, 50, "<|pre|>", "<|suf|>", "⟦'mid\\⟧")],
)
def test_examples_match_reference_and_round_trip(spark, settings):
    examples_df = stage(fill_in_middle(make_documents(spark, ROWS), settings))
    assert_same_rows(
        examples_df, [build_reference_example(*row, settings) for row in ROWS]
    )
    restored_df = examples_df.select("doc_id", restore_text(settings))
    assert_same_rows(restored_df, [(doc_id, text or "") for doc_id, text in ROWS])
    assert {row.form for row in examples_df.select("form").collect()} == {
        "plain",
        "psm",
        "spm",
    }


@pytest.mark.parametrize("max_error", [0, 3, 127])
def test_offsets_are_exact_and_residuals_are_within_max_error(spark, max_error):
    rows = [(1, SKEWED_TEXT), (2, generate_prose(2, 1500)), *make_edge_case_rows()]
    indexed_df = make_documents(spark, rows).select(
        "text", rank_index("text", max_error).alias("index")
    )
    offsets_sql = f"transform(sequence(0, index.n_units), rank -> {bytes_before('index', 'rank')})"
    for text, index, offsets in indexed_df.withColumn(
        "ends", F.expr(offsets_sql)
    ).collect():
        sizes = (len(unit.encode()) for unit in UNIT_PATTERN.findall(text or ""))
        assert offsets == list(accumulate(sizes, initial=0))
        assert all(abs(residual - 128) <= max_error for residual in index.residuals)


def test_uniform_text_needs_few_segments(spark):
    index = index_units(make_documents(spark, [(1, generate_prose(1, 5000))])).first()[
        "index"
    ]
    assert len(index.segments) < index.n_units / 500


def test_reuses_stored_index_for_new_seed_without_python_udf_or_shuffle(spark, capsys):
    examples_df = rearrange(
        stage(index_units(make_documents(spark, ROWS[:40]))), InfillingConfig(seed=2)
    )
    examples_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    assert_same_rows(
        examples_df,
        [build_reference_example(*row, InfillingConfig(seed=2)) for row in ROWS[:40]],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    expected = [build_reference_example(*row, InfillingConfig()) for row in rows]
    assert_same_rows(fill_in_middle(make_documents(spark, rows)), expected)


@pytest.mark.parametrize(
    "unfit", [{"percent": 101}, {"prefix": ""}, {"prefix": "<S>"}, {"prefix": "|P|"}]
)
def test_rejects_invalid_config(unfit):
    with pytest.raises(ValueError):
        InfillingConfig(**unfit)


def test_job_matches_reference_sql(spark, sample):
    result_df = jobs.infilling_examples(spark, sample.path)
    expected = sample.database.sql(jobs.INFILLING_EXAMPLES_SQL)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
