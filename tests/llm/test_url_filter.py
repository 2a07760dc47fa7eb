"""Compare URL filters with a brute-force reference that checks every rule against every URL."""

import random
import re

import pytest
from pyspark.sql import functions as F

from templatelens.llm import jobs, recipe
from templatelens.llm.bloom_cascade import BloomCascade
from templatelens.llm.url_filter import classify_urls
from tests.comparing import assert_same_rows


def tables(spark, urls, rules):
    rows = [(n if n % 7 else None, url, "extra", "extra") for n, url in enumerate(urls)]
    return (
        spark.createDataFrame(
            rows, "page_id long, url string, host string, best string"
        ),
        spark.createDataFrame(rules, "verdict string, host string, path string"),
    )


def classify_url(url, rules, default):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_cascade_is_exact_for_known_keys(spark):
    all_keys_df = spark.range(6000).selectExpr("id", "concat('key', id % 3000) AS key")
    cascade = BloomCascade.of(
        all_keys_df.filter("id % 3 = 0"), all_keys_df, min_hashes=3
    )
    assert len(cascade.levels) > 3
    assert sum(len(level.bits) for level in cascade.levels) < 1000
    assert (
        all_keys_df.filter(
            cascade.contains(F.col("key")) != F.expr("id % 3 = 0")
        ).count()
        == 0
    )


def test_classifies_edge_case_urls(spark):
    www = "www.example.com"
    long_host = "a." * 20_000 + "net"
    long_path = "/es" * 100_000
    cases = {
        f"http://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
        "https://WWW.Example.COM/en/a?q=/#f": (www, "/en/a", f"{www}/en/", "allow"),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/\n😀://b/": ("net", "/fr/\n😀://b/", "net/fr/", "block"),
        "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    invalid_rules = [("block", None, "/"), ("block", "", ""), ("block", "co", "m/EN/")]
    invalid_rules += [(None, "com", "/EN/")]
    verdicts_df = classify_urls(
        *tables(spark, [*cases, *cases], [*recipe.URL_RULES, *invalid_rules])
    )
    assert_same_rows(verdicts_df.drop("page_id"), 2 * list(cases.values()))


@pytest.mark.parametrize("rules_per_pass", [1000, 40])
def test_many_rules_match_brute_force(spark, rules_per_pass):
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        path = "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))
        return host, rng.choice(["", *[path] * 5])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(80)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1500)]
    verdicts_df = classify_urls(*tables(spark, urls, rules), "block", rules_per_pass)
    assert_same_rows(
        verdicts_df.drop("page_id"), [classify_url(url, rules, "block") for url in urls]
    )


def test_empty_tables(spark):
    assert classify_urls(*tables(spark, [], recipe.URL_RULES)).collect() == []
    assert_same_rows(
        classify_urls(*tables(spark, ["a://b/"], [])), [(None, "b", "/", None, "allow")]
    )


def test_job_matches_reference_sql(spark, sample):
    expected = sample.database.sql(jobs.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(jobs.url_verdicts(spark, sample.path), expected)
