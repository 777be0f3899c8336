"""Rules on web addresses against a plain loop over all rules."""

import random

from failcast.llm import urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("Example.com", "", "block"),
         ("www.example.com", "/de", "allow"), ("com", "/de/very/long/", "allow"), ("ample.net", "/", "allow"), (None, "/", "block"),
         ("example.org", "/é", "block"), ("example.org", "/é", "allow")]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), h.lower() + p, v) for h, p, v in RULES
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_longest_rule_decides(spark):
    rng = random.Random(1)
    hosts = ["example.net", "WWW.Example.net", "xample.net", "net", "network", "a.b.www.example.com", "example.com", "www.example.com",
             "example.org", "É.example.org", "", ".", "..net", "example.net.", "example.net:80"]
    paths = ["", "/", "/en", "/en/", "/en/x/y", "/de/very/long/way", "/dé", "/é/1", "?q=/en/", "/en/?a#b", "#/en/", "/a://b/en/", "/\n/en/"]
    found = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    found += [None, "", "example.net/en/", "http:/example.net/", "http://example.net/en/" + "x/" * 20000, "http://" + "a." * 3000 + "net/"]
    found += ["http://one.example.net/en/25"] * 500  # one address may hold much of a table
    pages = spark.createDataFrame([(i % 700, u, 0) for i, u in enumerate(found)], "page_id long, url string, rule int").repartition(5)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = urls.judge_urls(pages, rules).collect()
    assert sorted(got, key=str) == sorted([(i % 700, *expected(u)) for i, u in enumerate(found)], key=str)
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), rules).collect() == []


def test_query_judges_every_page(spark, tmp_path):
    found = ["http://a.example.net/en/1", "http://a.example.net/de/1", "https://x.org/fr/", "http://example.com/de/", "http://net", None]
    spark.createDataFrame(list(enumerate(found)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.rule, r.verdict) for r in urls.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("org/fr/", "allow"), 3: ("example.com/de/", "block"),
                   4: (None, "allow"), 5: (None, "allow")}
