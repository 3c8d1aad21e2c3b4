import random
import re

from auditlake.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "/fr/", "block"), ("b.org", "", "allow"),
         ("b.org", "", "block"), (None, "/", "block"), ("", "/", "block")]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(-len(h + p), -len(h), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = min(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_matches_rule_by_rule(spark):
    draw = random.Random(1)
    hosts = ["example.net", "A.Example.NET", "x.a.example.net", "notexample.net", "b.org", "c.org", "net", "", "É.org", "x..net", "net."]
    ends = ["", "/", "/en/", "/en/xy?q=/fr/", "/fr/#a", "?x", "/EN/", "/fr", "/en/\n/x", "/" + "é" * 5000]
    urls = [draw.choice(["http://", "https://", "://", "", "a://b://"]) + draw.choice(hosts) + draw.choice(ends) for _ in range(600)]
    urls += [None, "", "no url", "http://example.net/en/" + "a/" * 20_000]
    pages = spark.createDataFrame([(k, u, "clash", 1) for k, u in enumerate(urls)], "page_id long, url string, host string, short int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {k: plain(u) for k, u in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.where("false"), rules).collect() == []
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules.where("false")).collect()] == [(None, "allow")] * 2
