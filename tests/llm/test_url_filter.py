"""URL parts and rules, and trees that find what labels have in common."""

from __future__ import annotations

from grantline.llm.url_filter import RULES, judge_urls


def test_rules_and_learned_verdicts(spark, store):
    fixed = [("HTTP://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"), ("x://org/", "org", "/", "org/", "allow"),
             ("x://example.org", "example.org", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None), ("x://borg/", "borg", "/", None, None)]
    learned = [(f"http://s{k}.net/{'p' * (k % 7)}" + "?a=1&b=2&c=3" * (k % 2), None, None, None, "block" if k % 2 else "allow") for k in range(100)]
    pages = spark.createDataFrame([(k, r[0], "") for k, r in enumerate([*fixed, *learned])], "page_id long, url string, html string")
    labelled = spark.createDataFrame([(f"http://t{k}.{'net' if k % 3 else 'com'}/{'q' * (k % 5)}" + "?x=5&y=6&z=7" * (k % 2), k % 2 == 1) for k in range(200)], "url string, blocked boolean")
    got = {r.page_id: r for r in judge_urls(pages, store, labelled=labelled).collect()}
    for k, (_, host, path, rule, verdict) in enumerate(fixed):
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert verdict in (None, got[k].verdict)
    right = sum(got[k].verdict == r[4] for k, r in enumerate(learned, len(fixed)))
    assert right >= 95
    assert judge_urls(pages.limit(0), store).count() == 0


def test_rules_equal_a_search_of_all_rules(spark, store):
    hosts = ["org", "a.org", "example.org", "b.Example.ORG", "com", "x.com", "xcom", "a.net", "com.net", ""]
    paths = ["", "/", "/es", "/es/1", "/en/1", "/en/12", "/fr/a", "/de/", "/De/", "/x?y=/de/", "#/de/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), store).collect()}
    for k, url in enumerate(urls):
        host, slash, path = url.partition("://")[2].replace("?", "#").partition("#")[0].partition("/")
        host = host.lower()
        fits = [(len(rule), rule, verdict) for verdict, rule in RULES
                if f".{host}".endswith(f".{rule.partition('/')[0]}") and (slash + path).startswith(rule[rule.index("/"):])]
        if fits:
            assert got[k] == max(fits)[1:], url
        else:
            assert got[k][0] is None


def test_a_few_urls_repeated_often(spark, store):
    pages = spark.range(8000).selectExpr("id page_id", "if(id % 2 = 0, 'http://a.com/fr/1', 'http://b.com/de/1') url")
    got = judge_urls(pages.union(spark.sql("select 8000, 'http://c.net/'")), store, train_rows=40).groupBy("host", "verdict").count().collect()
    assert {(r.host, r.verdict): r["count"] for r in got if r.host != "c.net"} == {("a.com", "allow"): 4000, ("b.com", "block"): 4000}


def test_labels_that_say_nothing_about_other_suffixes_block_nothing_there(spark, store):
    urls = [(f"http://s{k}.{'com' if k % 3 else 'org'}/{'p' * (k * 7 % 11)}", k * k % 7 < 3) for k in range(300)]
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    pages = spark.range(100).selectExpr("id page_id", "concat('http://s', id, '.net/ppp') url")
    assert judge_urls(pages, store, labelled=labelled).where("verdict = 'block' or block_score not between 0 and 1").count() == 0


def test_every_different_label_counts(spark, store):
    written = []

    class Kept(type(store)):
        def write(self, df):
            written.append(super().write(df))
            return written[-1]

    labelled = spark.range(60_000).selectExpr("concat('http://s', id, '.net/') url", "false blocked")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages, Kept(spark, "labels"), labelled=labelled).first().verdict == "allow"
    assert written[-1].count() == 60_000
