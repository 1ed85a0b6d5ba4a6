"""URL filters: parts and rules against a plain version, the model on held-out hosts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from closecast.llm import url_filter
from closecast.llm.url_filter import ALLOW, BLOCK, Rule

ODD = [None, "", "no scheme/de/", "http://", "http://net", "http://NET/", "x://a.NET?q=/en/", "http://example.net/en", "http://example.net/en/", "http://A.example.net/en/#/de/",
       "http://badexample.com/de/x", "http://example.com/de/x", "http://b.example.com/fr/de/", "http://org/fr/1", "http://a.org/FR/", "http://é.ÀB.net/ü\n/x?y", "a://b://c.net/en/",
       "http://shop.example.net:80/en/", "http://example.com/" + "long/" * 5000]


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.learn_urls(url_filter.labelled_urls(spark))


def parts(url: str | None) -> tuple[str, str]:
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match("[^?#]*", rest[len(host):])[0]


def test_parts_and_rules(spark, model):
    rules = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*ODD, ODD[5]])], "page_id long, url string, prediction string")
    rows = url_filter.judge_urls(pages, url_filter.EXAMPLE_RULES, model).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        host, path = parts([*ODD, ODD[5]][r.page_id])
        assert (r.host, r.path) == (host, path)
        fits = [n for n in rules if f".{host}".endswith("." + n.split("/", 1)[0]) and path.startswith("/" + n.split("/", 1)[1])]
        want = max(fits, key=len, default=None)
        assert r.rule == want and r.verdict == (rules[want] if want else r.verdict) and r.verdict in (ALLOW, BLOCK)
        assert host or r.verdict == ALLOW


def test_equally_long_rules(spark, model):
    pages = spark.createDataFrame([(1, "http://b.ac/de/")], "page_id long, url string")
    for rules in ((Rule(ALLOW, "b.ac", "/"), Rule(BLOCK, "ac", "/de")), (Rule(BLOCK, "ac", "/de"), Rule(ALLOW, "b.ac", "/"))):
        assert url_filter.judge_urls(pages, rules, model).first().rule == "b.ac/"


def test_hosts_that_the_model_never_saw(spark, model):
    """Made-up hosts: half carry words of blocked sites in new company, half don't."""
    bad = ["lucky-casino", "casinohub", "cheap-drugs-pills", "adult-zone", "bets-live", "spam-net", "click-ads", "xxx-club", "viagra-shop", "warez-world"]
    good = ["philosophy", "green-valley", "waterworks", "northern-lights", "thinktions", "archives", "pottery", "geology", "sheronth", "village-hall"]
    rows = [(i, f"https://{sub}{h}.example.{top}/{lang}/{i}.html") for i, h in enumerate(bad + good) for sub, top, lang in (("", "com", "en"), ("blog.", "org", "de"), ("m.", "com", "fr"))]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), (), model)
    wrong = got.where((F.col("page_id") < len(bad)) != (F.col("verdict") == BLOCK)).select("host").collect()
    assert len(wrong) <= 0.1 * len(rows), wrong


def test_empty_table(spark, model):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(none, url_filter.EXAMPLE_RULES, model).count() == 0
