import pytest
from pyspark.sql import functions as F

from eventwarden.llm.urls import (
    BlockedBloomFilter,
    UrlRule,
    canonical_url,
    evaluate_urls,
)
from tests.comparing import row_multiset, collect_by_key
from tests.llm.corpora import executed_plan, pages_df, with_clashing_columns

RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("block", "com", "/de/"),
)


def urls_df(spark, urls):
    return pages_df(spark, [(page_id, url, None) for page_id, url in enumerate(urls)])


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    expected = {
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://listed.org/": ("listed.org", "/", "org/", "allow"),
        "http://example.org?a=/en/1": ("example.org", "", None, "allow"),
        "x://com/de/://org/\n": ("com", "/de/://org/\n", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "https://www.listed.net/a/?utm_source=x": (
            "www.listed.net",
            "/a/",
            None,
            "block",
        ),
        "https://listed.net/A": ("listed.net", "/A", None, "allow"),
        "listed.net/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = urls_df(
        spark, ["http://listed.org", "http://listed.net/a", "", None] * 2
    )
    result = evaluate_urls(
        with_clashing_columns(urls_df(spark, expected)), blocklist, RULES
    )
    actual = collect_by_key(result, "page_id", "host", "path", "rule", "verdict")
    assert {url: actual[page_id] for page_id, url in enumerate(expected)} == expected
    assert "Python" not in executed_plan(result)


def test_normalizes_urls_to_canonical_form(spark):
    long_path = "/x" * 300_000
    expected = {
        "HTTPS://me@WWW.Site.example.:443/a//?b=2&utm_medium=m&a=1&#top": "site.example/a?a=1&b=2",
        "http://site.example:8080/?reference=1&ref=2": "site.example:8080?reference=1",
        f"http://site.example{long_path}": f"site.example{long_path}",
        "http:///a": None,
    }
    result = urls_df(spark, expected).withColumn("key", canonical_url("url"))
    assert collect_by_key(result, "url", "key") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(120_000).select("id", F.col("id").cast("string").alias("key"))
    probed = BlockedBloomFilter.of(keys.filter("id < 20000"), "key").probe(keys, "key")
    hits_by_membership = dict(
        probed.groupBy(F.col("id") < 20_000).agg(F.count_if("possible")).collect()
    )
    assert hits_by_membership[True] == 20_000
    assert 0 < hits_by_membership[False] < 500


@pytest.mark.parametrize("max_blocks", [1, 1000], ids=["saturated", "roomy"])
def test_exact_join_removes_all_false_positives(spark, max_blocks):
    url = F.concat(F.lit("http://site.example/"), F.greatest("id", F.lit(1998)))
    pages = spark.range(6000).withColumns(
        {"page_id": F.lit(None).cast("long"), "url": url}
    )
    result = evaluate_urls(pages, pages.filter("url RLIKE '[02468]$'"), [], max_blocks)
    assert row_multiset(result, "verdict") == {
        ("block",): 1998 + 2001,
        ("allow",): 2001,
    }


def test_handles_empty_blocklist_and_empty_pages(spark):
    pages = urls_df(spark, ["http://a.example/"])
    empty_df = urls_df(spark, [])
    assert row_multiset(evaluate_urls(pages, empty_df, RULES), "verdict") == {
        ("allow",): 1
    }
    assert evaluate_urls(empty_df, pages, RULES).isEmpty()
