"""Site rules and the character model of URLs. All addresses are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cuadre.llm.url_filter import ALLOW, BLOCK, Rule, best_limit, judge, train

RULES = [Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW), Rule("org", "/fr/", ALLOW)]
SCHEMA = "page_id bigint, url string, host string, verdict string"


def judged(spark, urls):
    rows = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], SCHEMA)
    return {r["url"]: tuple(r)[1:] for r in judge(rows, RULES).select("row.url", "host", "path", "rule", "verdict").collect()}


def test_rules_hosts_and_paths(spark):
    got = judged(spark, [
        "HTTP://A.Example.NET/en/1?x=/fr/", "http://example.net/EN/1", "http://example.net/en", "http://notexample.net/en/", "http://x.net",
        "http://x.org/fr/", "http://xorg/fr/", "http://x.org?u=http://y.net/", "ftp://net/#a/b", "no scheme", "", None, "x://y://z/é"])
    assert got["HTTP://A.Example.NET/en/1?x=/fr/"] == ("a.example.net", "/en/1", "example.net/en/", ALLOW)
    assert got["http://example.net/EN/1"][1:] == ("/EN/1", "net/", BLOCK)
    assert got["http://example.net/en"][2] == got["http://notexample.net/en/"][2] == "net/"
    assert got["http://x.net"][:3] == ("x.net", "", None)  # the rule needs a path
    assert got["http://x.org/fr/"][2:] == ("org/fr/", ALLOW)
    assert got["http://xorg/fr/"][2] is None
    assert got["http://x.org?u=http://y.net/"][:3] == ("x.org", "", None)
    assert got["ftp://net/#a/b"] == ("net", "/", "net/", BLOCK)
    assert got["no scheme"][:3] == got[""][:3] == got[None][:3] == ("", "", None)
    assert got["x://y://z/é"][:2] == ("y:", "//z/é")


def test_held_out_urls_are_told_apart(spark):
    words = {ALLOW: ["history", "science", "library", "museum"], BLOCK: ["casino", "cheap-pills", "free-bets", "jackpot"]}
    rows = [(f"http://{w}{i}.example/{w}/{i * 37 % 1000}", v) for v, ws in words.items() for w in ws for i in range(60)]
    model = train(spark.createDataFrame(rows, "url string, verdict string"))
    unseen = [(f"https://www.{w}-{i}.example/{i}?ref={w}", v) for v, ws in words.items() for w in ws for i in range(100, 120)]
    right = spark.createDataFrame(unseen, "url string, verdict string").where(model.verdict(F.col("url")) == F.col("verdict")).count()
    assert right >= 0.95 * len(unseen)
    very_long = spark.createDataFrame([("http://x.example/" + "casino/" * 5000,)], "url string")
    assert very_long.select(model.verdict(F.col("url"))).first()[0] == BLOCK


def test_without_labelled_urls_all_are_allowed(spark):
    assert judged(spark, ["http://a.com/", None, ""])["http://a.com/"][3] == ALLOW
    assert judged(spark, []) == {}


@pytest.mark.parametrize("steps,expected", [
    ([(-3, 0, 5), (4, 5, 0)], "between"), ([(1, 2, 0)], "none"), ([(0, 3, 3)], "any")])
def test_limit(steps, expected):
    limit = best_limit(steps)
    assert (-0.03 < limit < 0.04) if expected == "between" else limit == -float("inf") if expected == "none" else abs(limit) < 0.02
