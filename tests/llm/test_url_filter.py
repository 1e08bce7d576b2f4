"""Listed and learned rules on urls."""

import re

from pyspark.sql import functions as F

from barlake.llm.queries import SITES
from barlake.llm.url_filter import judge_urls

SCHEMA = "page_id long, url string, host string, verdict string"

URLS = [
    None, "", "no scheme.com/", "http://", "http://Example.COM/en/1", "https://www.example.com/en/1?x=/es/", "http://blog.example.com/en",
    "http://a.net/es/", "http://a.net/ES/", "http://net/fr/x", "http://anet/fr/x", "ftp://x.com?a/b", "http://x.com#/", "a://b.com/://c.net/es/",
    "http://ÀB.com/", "http://x.com\n/y", "http://wwwexample.com/en/", "http://x.www.example.com/en/?#",
]


def listed(url):
    """Host, path, rule and verdict by the list alone."""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in SITES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_the_longest_listed_rule_decides(spark):
    rows = [(n, url, "clash", "clash") for n, url in enumerate(URLS)] + [(3, URLS[5], "", ""), (None, URLS[4], "", "")]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), SITES).collect()
    assert len(found) == len(rows)
    for row in found:
        url = next(url for n, url, *_ in rows if n == row.page_id and listed(url)[0] == row.host and listed(url)[1] == row.path)
        assert (row.host, row.path, row.rule) == listed(url)[:3]
        assert row.verdict == (listed(url)[3] or "allow")
    assert judge_urls(spark.createDataFrame([], SCHEMA), SITES).count() == 0


def test_combinations_of_words_are_learned(spark):
    """Neither a language nor a site alone tells, but both together do."""
    rows = [(n, f"http://{site}.example.{top}/{language}/{n}") for n, (site, top, language) in enumerate(
        [("shop", "com", "en"), ("shop", "net", "es"), ("news", "com", "de"), ("news", "com", "es")] * 50
    )]
    rows += [(1000, "http://shop.example.org/en/7"), (1001, "http://news.example.org/es/7"), (1002, "http://shop.example.org/es/7"), (1003, "http://new.org/")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), SITES).where(F.col("page_id") >= 1000)
    assert {r.page_id: r.verdict for r in found.collect()} == {1000: "block", 1001: "allow", 1002: "block", 1003: "allow"}


def test_urls_of_many_frequent_words_teach_all_their_combinations(spark):
    """Ten words that tell nothing, each rarer than those that tell, stand in every url."""
    seen = [("shop", "com", "en"), ("shop", "net", "es"), ("news", "com", "de"), ("news", "com", "es")] * 50
    slug = lambda n: "-".join(f"word{n % 5}{letter}" for letter in "abcdefghij")
    rows = [(n, f"http://{site}.example.{top}/{language}/{slug(n)}/{n}") for n, (site, top, language) in enumerate(seen)]
    rows += [(1000, "http://shop.example.org/en/7"), (1001, "http://news.example.org/es/7"), (1002, "http://shop.example.org/es/7"), (1003, f"http://new.org/{slug(1)}")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), SITES).where(F.col("page_id") >= 1000)
    assert {r.page_id: r.verdict for r in found.collect()} == {1000: "block", 1001: "allow", 1002: "block", 1003: "allow"}
