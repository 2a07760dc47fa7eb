"""Tests that each corpus job returns the schema that downstream consumers depend on."""

import pytest

from templatelens import cli
from templatelens.llm import jobs
from templatelens.llm.simhash import fingerprint
from templatelens.sources.tables import read_table
from tests.comparing import assert_same_rows

# Columns without a type are bigint.
EXPECTED_COLUMNS = {
    "quality_verdicts": """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words
        base_failed:boolean kept:boolean score:double""",
    "benchmark_leaks": "doc_id item_id distance item_words end_word",
    "secret_spans": "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    "source_mix": "doc_id size source_size target:double taken",
    "near_duplicates": "doc_id fingerprint:string component_id",
    "token_counts": "doc_id n_bytes n_tokens over_limit:boolean",
    "personal_data_spans": "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    "token_files": "doc_id start n_tokens ids_crc32",
    "page_texts": "page_id url:string text:string n_chars",
    "url_verdicts": "page_id host:string path:string rule:string verdict:string",
    "infilling_examples": """doc_id n form:string prefix_chars middle_chars output_sha256:string
        restored_sha256:string""",
    "importance_sample": "doc_id n_features weight score rank",
    "nearest_neighbours": "query_id rank:int vec_id score:double",
}


@pytest.fixture(scope="module")
def results(spark, sample):
    return {
        name: job(spark, sample.path) for name, job in cli.discover_jobs([jobs]).items()
    }


def test_leading_columns_match_expected_schema(results):
    assert results.keys() == EXPECTED_COLUMNS.keys()
    for name, result_df in results.items():
        actual = [
            ":".join(column).removesuffix(":bigint") for column in result_df.dtypes
        ]
        assert (
            actual[: len(EXPECTED_COLUMNS[name].split())]
            == EXPECTED_COLUMNS[name].split()
        )


def test_fingerprints_are_unsigned_16_digit_hex(spark, sample, results):
    hex_by_id = dict(
        results["near_duplicates"].select("doc_id", "fingerprint").collect()
    )
    signed_df = read_table(spark, sample.path, "documents").select(
        "doc_id", fingerprint("text")
    )
    assert hex_by_id == {
        doc_id: f"{bits % 2**64:016x}" for doc_id, bits in signed_df.collect()
    }
    assert any(digits.startswith("0") for digits in hex_by_id.values())


def test_flags_documents_over_context_length(sample, results, encode):
    expected = [
        (row["doc_id"], len(encode(row["text"])) > 512)
        for row in sample.rows("documents")
    ]
    assert_same_rows(results["token_counts"].select("doc_id", "over_limit"), expected)
