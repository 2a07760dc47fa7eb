"""Tests for the corpus pipeline on documents with injected data quality issues."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from templatelens.session import stage
from tests.comparing import collect_rows
from tests.interruptions import stopped_after_writing
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_prose

QUESTION = generate_prose("question", 30)


def write_tables(spark, folder, rows):
    labels = [(doc_id, 1, 0) for doc_id, *_ in rows[:20]]
    tables = {
        "documents": make_documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_each_stage_removes_only_expected_rows(spark, tmp_path, encode):
    clean = [
        (n, generate_prose(n, 2000 if n == 1 else 120), ["a", "b", None][n % 3])
        for n in range(45)
    ]
    low_quality = [
        *make_edge_case_rows(),
        (100, generate_prose(100).replace(" ", " ### ")),
    ]
    duplicates = [
        clean[0],
        (200, clean[2][1]),
        (201, clean[1][1] + " more"),
        (None, clean[3][1]),
    ]
    contaminated = [
        (
            300,
            f"{generate_prose(300)} {QUESTION.replace(' ', ' zzz ', 2)} {generate_prose(301)}",
        )
    ]
    docs_df = input_df = write_tables(
        spark, tmp_path, clean + low_quality + duplicates + contaminated
    )
    id_counts = []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    expected_by_stage = (clean + duplicates + contaminated, clean + contaminated, clean)
    assert id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert (
        id_counts[3] == id_counts[4]
        and set(id_counts[3]) <= set(id_counts[2])
        and set(id_counts[3].values()) == {1, 2}
    )
    index = docs_df.orderBy("start").collect()
    sizes = [
        len(encode(clean[doc_id][1])) + 1 for doc_id in sorted(id_counts[3].elements())
    ]
    assert [(row.start, row.n_tokens) for row in index] == list(
        zip(accumulate([0, *sizes]), sizes)
    )


def test_empty_input_produces_no_tokens(spark, tmp_path, tokenizer_dir):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name):
    docs_df = write_tables(
        spark, tmp_path, [(1, generate_prose(1, 100_000)), *make_edge_case_rows()]
    )
    output = collect_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    assert 1 in {row[0] for row in output}
    assert (
        len(output) == docs_df.count()
        if name == "token_output"
        else set(output) <= set(collect_rows(docs_df))
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        return lambda _, df, __: calls.append(doc_id) or df.filter(
            f"doc_id <> {doc_id}"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"stage_{n}", make_drop_stage(n)) for n in range(3)],
    )
    write_tables(spark, tmp_path, [(n, "text") for n in range(4)])
    with stopped_after_writing("stage_1"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    assert calls == [0, 1, 2] and [row.doc_id for row in result_df.collect()] == [3]
