"""Jobs that run the corpus operators on a directory of tables with production settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from templatelens.functions.sql import literals
from templatelens.llm import credentials, personal_data, recipe
from templatelens.llm.decontamination import find_contamination
from templatelens.llm.fill_in_middle import fill_in_middle, restore_text
from templatelens.llm.html_text import extract_main_text
from templatelens.llm.mixing import plan_mix
from templatelens.llm.neighbours import build_index
from templatelens.llm.quality import evaluate_quality
from templatelens.llm.resampling import rank_by_importance
from templatelens.llm.simhash import group_near_duplicates
from templatelens.llm.token_counts import count_tokens
from templatelens.llm.url_filter import classify_urls
from templatelens.session import new_staging_path
from templatelens.sources.tables import read_table

# DuckDB SQL equivalent of url_verdicts.
URL_VERDICTS_SQL = f"""
    WITH rules(verdict, host, path) AS (VALUES {', '.join(map(repr, recipe.URL_RULES))}),
    urls AS (
        SELECT
            page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT urls.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
    FROM urls LEFT JOIN LATERAL (
        SELECT rules.host || rules.path AS rule, rules.verdict
        FROM rules
        WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
        ORDER BY length(rule) DESC
        LIMIT 1) AS best ON true
"""

# DuckDB SQL equivalent of infilling_examples.
INFILLING_EXAMPLES_SQL = """
    WITH drawn AS (
        SELECT
            doc_id,
            coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
            len(units) AS n,
            list_transform([1, 9, 17, 25], lambda digit:
                ('0x' || substr(sha256('1:' || doc_id), digit, 8))::BIGINT) AS h
        FROM documents),
    cut AS (
        SELECT
            *,
            least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
            greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
            coalesce(array_to_string(units[1:low], ''), '') AS head,
            coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
            coalesce(array_to_string(units[high + 1:n], ''), '') AS tail,
            CASE
                WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT
        doc_id, n, form,
        CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
        CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
        sha256(CASE form
            WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
            WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
            ELSE whole END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM cut
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality against the trusted documents and flag whether to keep it."""
    docs = recipe.load_documents(spark, data_dir)
    return evaluate_quality(
        docs, recipe.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain an exact or near-exact match of a benchmark item."""
    docs = recipe.load_documents(spark, data_dir)
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets and linked credential parts in each document."""
    findings = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, credentials.BASE_KINDS, credentials.KINDS, "start", "rank"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), recipe.MIXTURE)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(recipe.load_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    Runs that share a ``cache_dir`` encode only new texts; without one the cache starts empty.
    """
    docs = recipe.load_documents(spark, data_dir)
    counts = count_tokens(
        docs, recipe.tokenizer(tokenizer_file), cache_dir or new_staging_path(spark)
    )
    over_limit_expr = f"n_tokens > {recipe.CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit_expr)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(
        findings, personal_data.BASE_KINDS, personal_data.KINDS, "rank", "start"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents' token ids and return their locations and checksums from the files."""
    docs = read_table(spark, data_dir, "documents")
    return recipe.export_tokens(docs, output_dir, tokenizer_file)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each web page using the longest rule that matches its URL."""
    values_sql = ", ".join(f"({literals(rule)})" for rule in recipe.URL_RULES)
    rules = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rules(verdict, host, path)"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fill-in-the-middle training examples and hash the transformed and restored texts."""
    examples = fill_in_middle(recipe.load_documents(spark, data_dir), recipe.INFILLING)
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(recipe.INFILLING), 256).alias("restored_sha256"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and rank the sampled documents."""
    target = read_table(spark, data_dir, "benchmark")
    return rank_by_importance(
        recipe.load_documents(spark, data_dir), target, recipe.RESAMPLING
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of every 50th embedding."""
    index = build_index(read_table(spark, data_dir, "embeddings"), recipe.N_NEIGHBOURS)
    return index.neighbours(recipe.NEIGHBOUR_QUERY_FILTER)


def _build_span_report(
    findings: DataFrame, base_kinds: Sequence[str], kinds: Sequence[str], *order: str
) -> DataFrame:
    """Count and hash the base spans, and serialise all spans as ``kind:start:end``.

    Spans are sorted by ``order``, where ``rank`` is the position of the span's kind in ``kinds``.
    """
    sort_exprs = {
        "start": "span.start",
        "rank": f"array_position(array({literals(kinds)}), span.kind)",
    }
    label_expr = "concat_ws(':', span.kind, span.start, span.end) AS label"
    struct_expr = f"struct({', '.join(sort_exprs[key] for key in order)}, {label_expr})"

    def format_spans(column: str) -> str:
        return f"array_join(sort_array(transform({column}, span -> {struct_expr})).label, ',')"

    count_exprs = (
        f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in base_kinds
    )
    return findings.selectExpr(
        "*", "filter(spans, span -> span.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
