"""Count tokens using a persistent cache to avoid encoding the same text twice.

The cache is a Parquet dataset of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. Its rows are immutable and it is append-only, so interrupted or concurrent
runs are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.llm.frames import skew_join, row_key, replicate_rows
from templatelens.llm.tasks import text_or_empty
from templatelens.llm.tokenizer import Tokenizer
from templatelens.session import stage
from templatelens.sources.tables import escape_glob

_CACHE_SCHEMA = "content_digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for every row.

    Normalisation never affects tokenization: null becomes empty and all text is UTF-8. Each
    distinct text missing from the cache is encoded once, in full, and its count is appended. Rows
    with null or duplicate ids are counted like any other, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    folder = f"{cache_dir}/tokenizer_digest={tokenizer.digest}"
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("content_digest")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = stage(texts.select("doc_id", row_key(), digest, n_bytes))

    # Append an empty DataFrame to create the folder on first use.
    empty_df = digests.selectExpr("content_digest", "0L AS n_tokens").limit(0)
    empty_df.write.mode("append").parquet(folder)
    cache_lookup = stage(
        digests.select("content_digest", "row_key")
        .unionByName(
            spark.read.schema(_CACHE_SCHEMA).parquet(escape_glob(folder)), True
        )
        .groupBy("content_digest")
        .agg(
            F.count("row_key").alias("n_facts"),
            F.min("row_key").alias("row_key"),
            F.min("n_tokens").alias("n_tokens"),
        )
        .filter("n_facts > 0")
    )

    cache_misses = cache_lookup.filter("n_tokens IS NULL")
    uncached = replicate_rows(
        texts, digests, cache_misses.selectExpr("row_key", "1L AS copies")
    )
    new_counts = stage(
        uncached.select(digest, tokenizer.count(spark, "text").alias("n_tokens"))
    )
    new_counts.write.mode("append").parquet(folder)

    counts = cache_lookup.join(
        new_counts.withColumnRenamed("n_tokens", "n_encoded"), "content_digest", "left"
    ).selectExpr(
        "content_digest",
        "n_facts",
        "coalesce(n_tokens, n_encoded) AS n_tokens",
        "n_tokens IS NOT NULL AS was_cached",
    )
    doc_counts = skew_join(digests, stage(counts), "content_digest")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")
