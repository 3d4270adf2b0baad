"""URL filtering against a plain version that tries every rule on every URL."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fuelgrid.llm import urls

# All URLs and rules here are made up for the tests.
RULES = [
    ("example.com", "/", "allow"), ("example.com", "/ads", "block"), ("shop.example.com", "/", "block"), ("org", "/x/", "allow"),
    ("example.com", "/ads", "allow"), ("net", "", "block"), (None, "/", "block"),
]
LISTED = ["http://spam.test/a/?utm_source=x#top", "https://SPAM.test:443/b?q=1&utm_medium=y", None, "no address"]
PAGES = [
    None, "", "no address", "http://", "https://spam.test/a", "https://spam.test/A", "http://spam.test/b?q=1", "http://spam.test/b", "ftp://Shop.Example.com/ads/1",
    "http://example.com", "http://example.com?x=/ads", "http://notexample.com/ads", "http://a.example.com/adsense#x", "http://a.b.org/x/y", "http://b.net", "http://b.net",
    "http://example.com/\nads", f"http://{'a.' * 5000}example.com/{'p/' * 5000}", "http://é.example.com/ä?http://x", "x://y://example.com/",
]


def host_and_path(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    rest = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def expected(url):
    host, path = host_and_path(url)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if h and url and "://" in url and ("." + host).endswith("." + h) and path.startswith(p)]
    listed = url in ("https://spam.test/a", "http://spam.test/b?q=1")
    rule = max(fits, default=None)
    return host, path, rule and rule[3], listed, rule[2] if rule else "block" if listed else "allow"


@pytest.fixture(scope="module")
def pages(spark):
    """Pages with repeated rows and a column that has a result's name in other letters."""
    return spark.createDataFrame([(i // 2, x, "old") for i, x in enumerate(PAGES)], "page_id long, url string, Verdict string").repartition(3)


def filtered(spark, pages, rules=RULES, listed=LISTED):
    return urls.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), spark.createDataFrame([(x,) for x in listed], "url string"))


def test_verdicts_equal_those_of_every_rule_tried(spark, pages):
    found = filtered(spark, pages)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "listed", "verdict"]
    assert Counter(map(tuple, found.collect())) == Counter((i // 2, x, *expected(x)) for i, x in enumerate(PAGES))


def test_empty_tables(spark, pages):
    assert filtered(spark, pages.limit(0)).count() == 0
    assert {row.verdict for row in filtered(spark, pages, [], []).collect()} == {"allow"}


def test_filter_passes_listed_keys_and_few_others(spark):
    keys = spark.range(5000).selectExpr("cast(id AS string) AS url", "cast(id AS string) AS key")
    bloom = urls.bloom_filter(keys.where("url < '3'"))
    assert bloom.dtype == np.uint64
    passed = {row.key for row in urls.possible_hits(keys, bloom).collect()}
    listed = {str(i) for i in range(5000) if str(i) < "3"}
    assert listed <= passed and len(passed - listed) < 150
