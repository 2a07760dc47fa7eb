"""Filter web pages with host and path allowlists and blocklists, without a join.

A URL's *keys* combine its host suffixes with its path prefixes, limited to the host depths and
path lengths used in the rules. A Bloom filter cascade over all page keys determines exactly which
keys are rules, and a second cascade over the rules determines which of those block. Pages are never
shuffled, so a hot host causes no skew. Everything runs on Spark's built-in functions.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import let
from templatelens.llm.bloom_cascade import BloomCascade
from templatelens.session import stage

# Limits the filters serialized with each task to about 10 MB; longer lists take more passes.
RULES_PER_PASS = 1_000_000

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MATCH_TYPE = "struct<length: int, host_length: int, rule: string, blocks: boolean>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Rows
    with null or duplicate ids are classified like any other.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path; a null path matches any path. The
    longest rule takes precedence, then the longer host, then block. Unmatched pages get
    ``default``. Rules that lack a host, a known verdict or the path's leading slash are ignored.
    URLs are never truncated, and empty ``pages`` gives an empty result.
    """
    if default not in ("allow", "block"):
        raise ValueError("default must be 'allow' or 'block'")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    classified = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        F.lit(None).cast(_MATCH_TYPE).alias("best"),
    )
    rules = stage(
        rules.select("verdict", _ascii_lower(F.col("host")).alias("host"), "path")
        .fillna({"path": ""})
        .filter("verdict IN ('allow', 'block')")
        .filter("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
        .withColumn("key", F.concat("host", "path"))
    )
    n_passes = math.ceil(rules.count() / rules_per_pass)
    for pass_index in range(n_passes):
        rule_batch = rules.filter(f"pmod(xxhash64(key), {n_passes}) = {pass_index}")
        classified = _apply_rules(
            stage(classified) if pass_index else classified, rule_batch
        )
    verdict = (
        f"IF(coalesce(best.blocks, {default == 'block'}), 'block', 'allow') AS verdict"
    )
    return classified.selectExpr("page_id", "host", "path", "best.rule", verdict)


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update ``best`` wherever one of ``rules`` matches with higher precedence."""
    keys = _keys(rules)
    rule_filter = BloomCascade.of(rules, pages.select(F.inline(keys)))
    block_filter = BloomCascade.of(rules.filter("verdict = 'block'"), rules)
    matches = F.transform(
        F.filter(keys, lambda entry: rule_filter.contains(entry.key)),
        lambda entry: F.struct(
            F.length(entry.key),
            entry.host_length,
            entry.key,
            block_filter.contains(entry.key),
        ).cast(_MATCH_TYPE),
    )
    best_match = F.greatest("best", F.array_max(matches))
    return pages.select(
        "page_id", "host", "path", F.explode(F.array(best_match)).alias("best")
    )


def _keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys for the host label counts and path lengths in ``rules``."""
    depths, lengths = (
        f"CAST(array({', '.join(map(str, sorted(values)))}) AS ARRAY<INT>)"
        for values in rules.selectExpr(
            "collect_set(size(split(host, '[.]')))", "collect_set(length(path))"
        ).first()
    )
    suffixes = (
        f"array_distinct(transform({depths}, n -> substring_index(host, '.', -n)))"
    )
    prefixes = f"array_distinct(transform({lengths}, n -> left(path, n)))"
    key = "named_struct('key', concat(suffix, prefix), 'host_length', length(suffix))"
    combined = f"flatten(transform({suffixes}, suffix -> transform(prefixes, prefix -> {key})))"
    return F.expr(let("prefixes", prefixes, combined))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
