"""Production settings shared by the standalone jobs and the corpus pipeline."""

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from templatelens.llm.fill_in_middle import InfillingConfig
from templatelens.llm.frames import broadcast_if_small
from templatelens.llm.mixing import MixtureConfig
from templatelens.llm.quality import fit_log_ratios
from templatelens.llm.resampling import ResamplingConfig
from templatelens.llm.token_files import (
    compute_checksums,
    read_token_files,
    write_token_files,
)
from templatelens.llm.tokenizer import Tokenizer
from templatelens.session import new_staging_path
from templatelens.sources.tables import read_table, repartition_if_few_splits

MAX_TRUSTED_DOCS = 400_000
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)
TOKENIZER_NAME = "byte_bpe_50k.json"
END_TOKEN_ID = 0
CONTEXT_TOKENS = 512
INFILLING = InfillingConfig(seed=1, percent=90, spm_percent=20)
RESAMPLING = ResamplingConfig(
    max_words=1, buckets=10_000, min_words=20, percent=10, seed=2024
)
N_NEIGHBOURS = 5
NEIGHBOUR_QUERY_FILTER = "vec_id % 50 = 0"
# Each rule is (action, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few splits to use all cores."""
    return repartition_if_few_splits(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer(path: str | None = None) -> Tokenizer:
    """Return the tokenizer at ``path``, by default :data:`TOKENIZER_NAME` in ``$TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a tokenizer, or set TOKENIZER_DIR to where {TOKENIZER_NAME} is"
        )
    return Tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED_DOCS
) -> np.ndarray:
    """Fit log ratios of trusted documents (good ``quality``, not ``toxic``) against all ``docs``.

    A null quality label is untrusted; a null toxicity label is treated as non-toxic. If more than
    ``max_trusted`` documents are trusted, about that many are sampled by a hash of their id, so the
    join with the labels does not shuffle any text. The corpus itself is never sampled.
    """
    trusted_ids = labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    sampled_ids = trusted_ids.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(trusted_ids.count(), 1))) < max_trusted
    )
    trusted_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_ids), "doc_id", "left_semi"
    )
    return fit_log_ratios(trusted_docs, docs)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, then read back each row's position, size and checksum."""
    output_dir = output_dir or new_staging_path(docs.sparkSession)
    write_token_files(docs, tokenizer(tokenizer_file), output_dir, END_TOKEN_ID)
    return compute_checksums(read_token_files(docs.sparkSession, output_dir))
