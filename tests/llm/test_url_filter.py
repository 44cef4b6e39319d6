"""All URLs in these tests are synthetic."""

from __future__ import annotations

import pytest

from stakewatch.llm.url_filter import BlockedBloomFilter, UrlRule, filter_urls
from tests.llm.corpora import assert_no_python_udfs, table, with_clashing_columns
from tests.support import assert_same_rows

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "tie.test", "/"),
    UrlRule("block", "tie.test", "/"),
]


def make_url_df(spark, *urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_rules_take_precedence_over_blocklist(spark):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://listed.org/a", "listed.org", "/a", "org/", "allow"),
        ("x://tie.test/", "tie.test", "/", "tie.test/", "block"),
        (
            "https://www.Bad.test:443/a/?utm_source=x&b=2&a=1#top",
            "www.bad.test:443",
            "/a/",
            None,
            "block",
        ),
        ("https://bad.test/a?a=1", "bad.test", "/a", None, "allow"),
        ("a://É.test/b://c\n", "É.test", "/b://c\n", None, "allow"),
        (
            "x://long.test" + "/" * 200_000 + "a",
            "long.test",
            "/" * 200_000 + "a",
            None,
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        make_url_df(spark, *(row[0] for row in expected)), "host", "block", "possible"
    )
    blocklist_df = make_url_df(
        spark,
        "http://bad.test/a?a=1&b=2",
        "http://bad.test/a?b=2&a=1",
        "http://listed.org/a",
        "",
        None,
    )
    result_df = filter_urls(pages_df, blocklist_df, RULES)
    assert_no_python_udfs(result_df)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict").collect(), expected
    )


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(40_000).selectExpr(
        "id", "concat('http://site.test/', id) AS url"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(many):
    probed_df = BlockedBloomFilter.build(many.filter("id < 10000"), "url", 16).probe(
        many, "url", "possible"
    )
    hits_by_membership = dict(
        probed_df.filter("possible").groupBy(probed_df.id < 10_000).count().collect()
    )
    assert hits_by_membership[True] == 10_000 and 0 < hits_by_membership[False] < 150


def test_bloom_filter_false_positives_are_not_blocked(many):
    blocked_df = filter_urls(many, many.filter("id < 10000"), bits_per_url=1).filter(
        "verdict = 'block'"
    )
    assert blocked_df.selectExpr("count(*)", "max(id)").first() == (10_000, 9_999)


def test_handles_empty_inputs(spark):
    assert (
        filter_urls(make_url_df(spark), make_url_df(spark, "a://b"), RULES).collect()
        == []
    )
    assert (
        filter_urls(make_url_df(spark, "a://b"), make_url_df(spark)).first().verdict
        == "allow"
    )
