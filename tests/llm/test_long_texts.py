"""Tests that processing long texts in chunks bounds memory usage without changing results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from templatelens.llm import quality, simhash, tasks
from tests.llm.corpora import generate_prose

LOG_RATIOS = np.arange(64.0)


def score(text):
    offsets = np.array([0, len(text)])
    return quality._compute_scores(
        np.frombuffer(text, np.uint8), offsets, LOG_RATIOS
    ).tolist()


def fingerprints(text):
    return [simhash._simhash(text, shingle_words) for shingle_words in (1, 3)]


TEXT_METRICS = pytest.mark.parametrize("measure", [quality._count, score, fingerprints])


@TEXT_METRICS
@settings(deadline=None, database=None)
@given(text=st.text("aBé., \n\t", max_size=60), split_bytes=st.integers(1, 9))
def test_results_are_independent_of_chunk_size(measure, text, split_bytes):
    expected = measure(text.encode())
    with (
        patch.object(tasks, "SPLIT_BYTES", split_bytes),
        patch.object(quality, "SPLIT_BYTES", split_bytes),
    ):
        assert measure(text.encode()) == expected


@TEXT_METRICS
def test_peak_memory_is_small_multiple_of_text_size(measure):
    text = f"{generate_prose('long', 100_000)}\n".encode() * 8
    tracemalloc.start()
    try:
        measure(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * len(text)
