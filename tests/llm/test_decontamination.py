"""Test benchmark decontamination against a dynamic programming edit distance reference."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from templatelens.llm import decontamination, frames, piece_routing
from templatelens.llm.decontamination import drop_contaminated, find_contamination
from templatelens.llm.piece_matching import find_closest_span
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_prose


def dp_edit_distance(pattern, words):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(words, 1):
        previous, column = column, [0]
        for row, pattern_word in enumerate(pattern, 1):
            substitution_cost = previous[row - 1] + (word != pattern_word)
            column.append(min(substitution_cost, previous[row] + 1, column[-1] + 1))
        best = min(best, (column[-1], end))
    return best


def brute_force_matches(rows, items, error_percent=20):
    for doc_id, text in rows:
        for item_id, item in set(items):
            pattern, words = (
                re.findall(r"[^\W_]+", (t or "").casefold()) for t in (item, text)
            )
            distance, end = dp_edit_distance(pattern, words)
            if pattern and distance <= len(pattern) * error_percent // 100:
                yield doc_id, item_id, distance, len(pattern), end


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["zzz"], ["zzz", words[index]]])
    return " ".join(words)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.fixture(params=["broadcast", "routed"])
def either_plan(request, monkeypatch):
    if request.param == "routed":
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20)


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dp_reference(pattern, words):
    assert find_closest_span(pattern, words) == dp_edit_distance(pattern, words)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 700])
def test_finds_all_matches_within_error_threshold(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    items = [
        (n, generate_prose(f"item {n}", size))
        for n, size in enumerate([5, 9, 14, 20, 33, 70])
    ]
    items += [
        (None, "la la la la la la la la la la"),
        items[2],
        (7, None),
        (8, ""),
        (9, "one"),
    ]
    rows = make_edge_case_rows()
    for doc_id in range(80):
        item = items[doc_id % 7][1]
        edited_item = apply_random_edits(
            item, rng.randrange(len(item.split()) // 3 + 1), rng
        )
        prefix, suffix = (
            generate_prose((doc_id, side).__repr__(), rng.choice([0, 30]))
            for side in "ab"
        )
        rows.append((doc_id, f"{prefix} {edited_item} {suffix}"))
    rows += [rows[-1], (None, items[3][1])]
    docs = make_documents(spark, rows)
    expected = list(brute_force_matches(rows, items))
    assert 40 < len(expected) < 80
    assert_same_rows(find_contamination(docs, make_benchmark(spark, items)), expected)
    clean_rows = [
        row
        for row in collect_rows(docs)
        if not list(brute_force_matches([row[:2]], items))
    ]
    assert_same_rows(drop_contaminated(docs, make_benchmark(spark, items)), clean_rows)


def test_matches_regardless_of_case_punctuation_and_document_length(spark, either_plan):
    items = [
        (1, "Which river flows through the Straße of Ulm?"),
        (2, "日本で一番高い山は何ですか"),
    ]
    rows = [
        (
            1,
            generate_prose(1, 200_000)
            + " WHICH!! river\nflows, through the STRASSE of ulm",
        ),
        (2, "質問:日本で一番高い丘は何ですか。"),
        (3, "Which river flows into the sea?"),
    ]
    matches = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert_same_rows(matches, [(1, 1, 0, 8, 200_008), (2, 2, 1, 13, 15)])


def test_finds_exact_match_of_short_item(spark):
    rows = [
        (1, "Quiz: who wrote Finnegans Wake? Guess."),
        (2, "Who read Finnegans Wake?"),
    ]
    docs = make_documents(spark, rows)
    items = make_benchmark(spark, [(7, "Who wrote Finnegans Wake?")])
    assert_same_rows(find_contamination(docs, items), [(1, 7, 0, 4, 5)])
    assert find_contamination(docs, items, min_item_words=5).collect() == []


@pytest.mark.parametrize("error_percent", [0, 45])
def test_saturated_filter_and_item_skew_do_not_affect_matches(
    spark, monkeypatch, error_percent
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    monkeypatch.setattr(piece_routing, "MAX_FILTER_BYTES", 8)
    monkeypatch.setattr(piece_routing, "TASK_BYTES", 2000)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_ROWS", 0)
    rng = random.Random(error_percent)
    items = [
        (n // 2, generate_prose(f"item {n}", size))
        for n, size in enumerate([12, 3, 25, 40, 8, 60])
    ]
    rows = make_edge_case_rows()
    for doc_id in range(45):
        item = items[0 if doc_id % 2 else rng.randrange(len(items))][1]
        first, second = (apply_random_edits(item, rng.randrange(3), rng) for _ in "ab")
        rows.append(
            (
                doc_id,
                f"{first} {generate_prose(doc_id, rng.choice([0, 40, 250]))} {second}",
            )
        )
    expected = list(brute_force_matches(rows, items, error_percent))
    assert len(expected) > 20
    matches = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), error_percent
    )
    assert_same_rows(matches, expected)


def test_scans_corpus_only_twice_with_many_item_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    items = [(n, generate_prose(f"item {n}", 20)) for n in range(60)]
    rows = [
        (n, f"{generate_prose(n, 50)} {items[n][1] if n < 4 else ''}")
        for n in range(10)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["block", "row_no"], F.lit("other"))
    )
    matches = find_contamination(
        docs.mapInArrow(count_rows_read, docs.schema), make_benchmark(spark, items)
    )
    assert_same_rows(matches, [(n, n, 0, 20, 70) for n in range(4)])
    assert rows_read.value == 2 * len(rows)


def test_items_without_words_match_nothing(spark, either_plan):
    items = make_benchmark(spark, [(1, None), (2, ""), (3, "?!")])
    assert (
        find_contamination(
            make_documents(spark, make_edge_case_rows()), items
        ).collect()
        == []
    )


def test_empty_tables(spark, either_plan):
    docs = make_documents(spark, [(1, generate_prose(1))])
    items = make_benchmark(spark, [(1, generate_prose(1, 20))])
    assert find_contamination(docs.limit(0), items).collect() == []
    assert drop_contaminated(docs, items.limit(0)).count() == 1
