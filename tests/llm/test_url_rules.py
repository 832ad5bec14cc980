from pyspark.sql import functions as F

from tallyframe.llm.url_rules import Rule, absolute_url, declared_links, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/"), Rule("block", "com", "/de/")]


def verdicts(spark, rows, links=None):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(rows)], "page_id long, url string, verdict string")
    found = {r.page_id: r for r in judge_urls(pages, RULES, links).collect()}
    assert len(found) == len(rows)
    return [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(len(rows))]


def test_rules_and_odd_urls(spark):
    assert verdicts(spark, [
        "HTTP://A.Bad.ORG/x/1?q=/", "http://bad.org/X/", "http://notbad.org", "https://a.com/de/?x", "a.com/de/", None, "", "x://y://z/p#://", "http://É.com?/de/",
    ]) == [
        ("a.bad.org", "/x/1", "bad.org/x/", "block"), ("bad.org", "/X/", "org/", "allow"), ("notbad.org", "", None, "allow"),
        ("a.com", "/de/", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("y:", "//z/p", None, "allow"), ("É.com", "", None, "allow")]


def test_decisions_reach_aliases(spark):
    urls = ["http://a.com/de/1", "http://b.net/1", "https://b.net/1/?utm_source=x#top", "http://c.net/1", "http://ok.org/1", "http://d.net/1", "http://e.com/de/2"]
    links = spark.createDataFrame([
        ("http://a.com/de/1", "http://mid.net/"), ("http://mid.net", "http://b.net/1"),
        ("http://c.net/1", "http://ok.org/1"), ("http://c.net/1", "http://e.com/de/2"), (None, "http://d.net/1"), ("http://d.net/1", "http://d.net/1")], "a string, b string")
    assert [v[3] for v in verdicts(spark, urls, links)] == ["block", "block", "block", "allow", "allow", "allow", "block"]
    assert [v[3] for v in verdicts(spark, urls, links.limit(0))] == ["block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert judge_urls(spark.createDataFrame([], "url string"), RULES, links.limit(0)).count() == 0


def test_declared_links(spark):
    pages = spark.createDataFrame([
        ("http://a/1", '<link href="http://a/main" rel="canonical">'), ("http://a/2", "<LINK rel=canonical HREF=http://a/main>"),
        ("http://a/3", '<meta http-equiv="refresh" content="0; url=http://b/">'), ("http://a/4", '<link rel="icon" href="http://a/i">'),
        ("http://a/5", None), (None, '<link rel="canonical" href="http://a/main">'), ("http://a/6", '<link rel="canonical" href="/relative?x=1&amp;y=2">'),
        ("http://a/7", """<meta http-equiv=refresh content="0;url='http://b/7'">"""), ("no address", '<link rel="canonical" href="/relative">')], "url string, html string")
    assert sorted(map(tuple, declared_links(pages).collect())) == [
        ("http://a/1", "http://a/main"), ("http://a/2", "http://a/main"), ("http://a/3", "http://b/"),
        ("http://a/6", "http://a/relative?x=1&y=2"), ("http://a/7", "http://b/7")]


def test_relative_targets(spark):
    cases = {
        ("//b.org/x", "https://a/1"): "http://b.org/x", ("/m", "http://a/d/1?q=/"): "http://a/m", ("m", "http://a/d/1?q=/"): "http://a/d/m",
        ("./m", "http://a/d/"): "http://a/d/m", ("m", "http://a"): "http://a/m", ("?p=2", "http://a/d/1?p=1#t"): "http://a/d/1?p=2",
        ("#top", "http://a/"): None, ("mailto:x@y.z", "http://a/"): None, ("", "http://a/"): None, ("m", "a/1"): None, ("HTTP://c/", "a"): "HTTP://c/"}
    df = spark.createDataFrame(list(cases), "target string, page string")
    assert {(r[0], r[1]): r[2] for r in df.select("target", "page", absolute_url(F.col("target"), F.col("page"))).collect()} == cases


def test_blocks_reach_relative_aliases(spark):
    pages = spark.createDataFrame([("http://x.com/de/1", '<link rel=canonical href="/main">'), ("http://x.com/main", None), ("http://x.com/other", "")], "url string, html string")
    found = {r.url: r.verdict for r in judge_urls(pages, RULES, declared_links(pages)).collect()}
    assert found == {"http://x.com/de/1": "block", "http://x.com/main": "block", "http://x.com/other": "allow"}
