import re

import pytest
from pyspark.sql import functions as F

from mealstats.llm.urls import BloomCascade, judge_by_rules, judge_urls

ALLOW, BLOCK = ["com/", "www.a.com/en/"], ["a.com/en/", "net/", "b.org/x/y/"]


def _brute_force(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S) if url else None
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    best = None
    for rule in ALLOW + BLOCK:
        domain, _, folder = rule.partition("/")
        if ("." + host).endswith("." + domain) and path.startswith("/" + folder) and len(rule) > len(best or ""):
            best = rule
    return host, path, best, "block" if best in BLOCK else "allow"


def test_verdicts_match_brute_force(spark):
    urls = [f"{s}://{h}{p}" for s in ("http", "HTTP") for h in ("A.com", "www.a.com", "x.www.a.com", "ba.com", "com", "n.net",
            "b.org", "c.b.org", "é.NET", "", "a..com", "a.com:80") for p in ("", "/", "/en", "/en/", "/en/1?q=/x/", "/x/y/z#a", "?a=/", "#://")]
    urls += [None, "", "no scheme", "a.com/en/", "x://y://a.com/", "http://a.com/" + "f/" * 5000, "http://a.com/\n/en/"]
    pages = spark.createDataFrame([(u, "c") for u in urls + urls[:5]], "url string, host string").withColumn("rule", F.lit(1))
    for r in judge_urls(pages, ALLOW, BLOCK).collect():
        assert (r.host, r.path, r.rule, r.verdict) == _brute_force(r.row.url), r.row.url
    assert judge_urls(pages.limit(0), ALLOW, BLOCK).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], []).collect()} == {"allow"}


def test_a_long_list_of_rules_stays_exact(spark):
    """Made-up hosts: 200,000 rules, of which the pages meet a few."""
    rules = spark.range(200_000).select(
        F.concat(F.lit("h"), "id", F.when(F.col("id") % 3 == 0, ".org/").otherwise(".b.net/x/")).alias("rule"),
        F.when(F.col("id") % 2 == 0, "block").otherwise("allow").alias("verdict"),
    )
    pages = spark.range(0, 400_000, 97).select(
        F.concat(F.lit("https://www.h"), "id", F.when(F.col("id") % 3 == 0, ".org/a").otherwise(".b.net/x/y")).alias("url"), "id")
    listed = F.col("row.id") < 200_000
    found = judge_by_rules(pages, rules.union(rules.limit(9)))
    wrong = (F.col("rule").isNotNull() != listed) | ((F.col("verdict") == "block") != (listed & (F.col("row.id") % 2 == 0)))
    assert found.count() == pages.count() and found.where(wrong).count() == 0


def test_cascade_is_exact_over_its_corpus(spark):
    keys = spark.range(60_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 37 == 0).alias("listed"))
    cascade = BloomCascade(keys)
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).count() == 0


def test_rules_have_one_form(spark):
    for bad in (["a.com"], ["/x/"], [" a.com/"]):
        with pytest.raises(ValueError):
            judge_urls(None, bad, [])
    with pytest.raises(ValueError):
        judge_urls(None, ["a.com/"], ["a.com/"])
