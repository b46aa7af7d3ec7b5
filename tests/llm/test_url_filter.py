"""Test URL filtering against a linear scan of all rules. All URLs are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.execution import create_small_dataframe
from holdfast.llm import bloom, url_filter
from holdfast.llm.bloom import BloomFilter
from holdfast.llm.url_filter import RULE_SCHEMA, canonical_url, apply_url_rules
from tests.llm.builders import to_sorted_tuples, get_python_operators, table

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("EXAMPLE.org", "/en/1", "block"),
    ("example.org", "/en/1", "allow"),
    ("a.example.org", "/e", "allow"),
    ("spam.test", None, "block"),
    (None, "/", "block"),
]
LISTED_URLS = [
    "https://example.net/en/12",
    "http://www.example.org/x/",
    None,
    "no host",
] * 2
URL_VARIANTS = {
    "HTTP://user:pw@WWW.Example.NET.:80/en/12/index.html?utm_source=a#top": "example.net/en/12",
    "https://example.net:8080/A//?z=1&ref=x&a=2&": "example.net:8080/A?a=2&z=1",
    "https://m.example.net?referrer=b": "m.example.net?referrer=b",
    "example.net/en/12": None,
}


def reference_url_filter(url, canonical):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + (prefix or "")), verdict, domain.lower() + (prefix or ""))
        for domain, prefix, verdict in RULES
        if domain
        and f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(prefix or "")
    ]
    is_blocklisted = canonical in ("example.net/en/12", "example.org/x")
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return host, path, rule, verdict, is_blocklisted


def test_canonicalizes_url_variants(spark):
    urls_df = create_small_dataframe(spark, zip(URL_VARIANTS), "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect())
        == URL_VARIANTS
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id < 5000 AS is_member", "string(id) AS key"
    )
    might_contain = BloomFilter.of(keys_df.filter("is_member"), 5000).might_contain(
        F.col("key")
    )
    match_counts = dict(
        keys_df.filter(might_contain).groupBy("is_member").count().collect()
    )
    assert match_counts[True] == 5000
    assert 0 < match_counts[False] < 0.01 * 35_000


@pytest.mark.parametrize("is_list_huge", [False, True])
def test_verdicts_match_reference_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, is_list_huge
):
    if is_list_huge:
        monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
        monkeypatch.setattr(url_filter, "BROADCAST_BYTES", 0)
    hosts = "org Example.org a.example.org badexample.org É.org example.net x.spam.test org.evil"
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/a",
        "/en/12",
        "/en/2?/en/1",
        "/x#y",
        "?a=://org/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts.split(), paths)]
    urls += [
        *URL_VARIANTS,
        None,
        "",
        "://",
        "a\n://org/\n",
        "http://example.org" + "/es" * 100_000,
    ]
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2]), url) for url in urls] + [(3, urls[12])] * 50

    pages_df = table(spark, rows, PAGES_SCHEMA).withColumn(
        "canonical", canonical_url(F.col("url"))
    )
    filler_urls = [f"https://filler.test/{i}" for i in range(100)]
    blocklist_df = create_small_dataframe(
        spark, zip(LISTED_URLS + filler_urls), "url string"
    )
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, RULES, RULE_SCHEMA), blocklist_df
    )
    result_rows = result_df.collect()
    assert to_sorted_tuples(
        (row.page_id, row.url) for row in result_rows
    ) == to_sorted_tuples(rows)
    for row in result_rows:
        actual = row.host, row.path, row.rule, row.verdict, row.listed
        assert actual == reference_url_filter(row.url, row.canonical), row.url
        assert row.page == row["a.b"] == "theirs"
    assert not get_python_operators(result_df)


def test_allows_urls_without_rules_or_blocklist(spark):
    pages_df = table(spark, [(1, "https://example.org/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(pages_df, create_small_dataframe(spark, [], RULE_SCHEMA))
        .first()
        .verdict
        == "allow"
    )


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(DataError, match="neither allow nor block"):
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA),
            create_small_dataframe(spark, [("org", "/", "deny")], RULE_SCHEMA),
        )
