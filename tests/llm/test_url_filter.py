"""Tests for URL filtering, compared with brute-force matching of every rule against every URL."""

import itertools
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from graphkiln.llm import queries, url_filter
from graphkiln.llm.url_filter import classify_urls, build_rule_table
from tests.llm.support import index_by_first_column, read_sample_rows
from tests.support import get_physical_plan, collect_rows


def reference_url_filter(url, site_rules=queries.SITE_RULES):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(site + prefix), verdict, site + prefix)
        for site, prefix, verdict in site_rules
        if (host == site or host.endswith(f".{site}")) and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def table(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_site_rules_match_brute_force(spark, work, either_scale):
    site_rules = [*queries.SITE_RULES, ("a+b.org", "", "block")]
    site_rules += [("example.com", "/d", "allow"), ("example.com", "/de/", "allow")]
    hosts = [
        "net",
        "Example.NET",
        "x.example.net",
        "xexample.net",
        "example.net:80",
        "example.com",
        "network",
        ".org",
    ]
    hosts += [
        "a+b.org",
        "aab.org",
        "É.\u212a.org",
        "",
        "example.net.evil.com",
        "u@example.com",
        "a\nb.net",
    ]
    paths = [
        "",
        "/",
        "/en/",
        "/en",
        "/EN/",
        "/de/x",
        "/dx",
        "/fr/",
        "?/en/",
        "#/de/",
        "/x?u=http://example.net/en/",
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://example.net/en/" + "a/" * 100_000,
    ]
    urls += [f"http://{host}{path}" for host, path in itertools.product(hosts, paths)]
    classified_df = classify_urls(
        table(spark, urls), build_rule_table(spark, site_rules, []), work
    ).orderBy("page_id")
    assert collect_rows(classified_df.select("host", "path", "rule", "verdict")) == [
        reference_url_filter(url, site_rules) for url in urls
    ]


def test_patterns_apply_when_no_site_rule_matches(spark, work):
    patterns = [
        (pattern, "block") for pattern in ("||ads.", "/cart^", "/img/*.gif|", "rack")
    ] + [("/docs/", "allow")]
    expected = {
        "http://ads.example.org/": "||ads.",
        "http://x.ADS.example.org/": "||ads.",
        "http://roads.example.org/ads.html": None,
        "http://example.org/cart": "/cart^",
        "http://example.org/Cart?id=1": "/cart^",
        "http://example.org/carts": None,
        "http://example.org/img/a/b.gif#top": "/img/*.gif|",
        "http://example.org/img/b.gif.html": None,
        "http://example.org/tracker": "rack",
        "http://ads.example.org/docs/cart": "/docs/",
        "http://ads.trusted.org/cart": None,
    }
    rules_df = build_rule_table(
        spark,
        [("trusted.org", None, "allow"), (None, "/", "block")],
        [*patterns, (None, "block")],
    )
    classified_df = (
        classify_urls(table(spark, expected), rules_df, work)
        .orderBy("page_id")
        .select("pattern", "verdict")
    )
    assert collect_rows(classified_df) == [
        (pattern, dict(patterns).get(pattern, "allow")) for pattern in expected.values()
    ]


def test_indexes_each_rule_by_its_rarest_token(spark):
    tokens_df = spark.createDataFrame(
        enumerate(["example"] * 3 + ["com"] * 2 + ["de", "org"]),
        "page int, token string",
    )
    rules_df = build_rule_table(
        spark,
        [("example.com", "/de/", "block"), ("example.com", "/de", "block")],
        [("*x*", "block")],
    )
    index_df = url_filter._index_by_rarest_token(rules_df, tokens_df, "page").select(
        "ruling.text", "token"
    )
    assert dict(collect_rows(index_df)) == {
        "example.com/de/": "de",
        "example.com/de": "com",
        "*x*": "",
    }


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="must be allow or block"):
        build_rule_table(spark, [("net", "/", "deny")]).collect()


def test_handles_duplicates_column_collisions_and_empty_input(spark, work):
    input_rows = [(1, "http://a.net/", 1, "x", "y")] * 2
    input_rows += [
        (1, "http://a.org/", 2, None, None),
        (None, "http://a.net/", 3, "", ""),
    ]
    pages_df = spark.createDataFrame(
        input_rows, "page_id long, url string, _page int, Verdict string, token string"
    )
    rules_df = build_rule_table(spark, queries.SITE_RULES)
    classified_df = classify_urls(pages_df, rules_df, work).select(
        "_page", "token", "verdict"
    )
    assert collect_rows(classified_df.orderBy("_page")) == [(1, "y", "block")] * 2 + [
        (2, None, "allow"),
        (3, "", "block"),
    ]
    assert collect_rows(classify_urls(pages_df.limit(0), rules_df, work)) == []
    assert (
        classify_urls(pages_df, rules_df.limit(0), work, default="block")
        .filter(F.col("verdict") == "block")
        .count()
        == 4
    )


def test_sample_data_matches_reference_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|NestedLoop|Cartesian|ExistingRDD", get_physical_plan(result_df)
    )
    rows_by_id = index_by_first_column(result_df)
    for page in read_sample_rows(sample_dir, "pages"):
        row = rows_by_id[page["page_id"]]
        expected = reference_url_filter(page["url"])
        assert row[1:4] == expected[:3]
        assert row.verdict == dict(url_filter.COMMON_PATTERNS).get(
            row.pattern, expected[3]
        )
