"""URL rules against a plain search for the longest rule that fits."""

from __future__ import annotations

import re

from txnrisk.llm import urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", None, "block"), ("a.com", "/x", "allow"), (None, "/", "block"), ("b.com", "/", None)]
URLS = [None, "", "example.org/es/", "http://EXAMPLE.org/es/1", "https://www.example.org/en/12?x=/es/", "http://org",
        "http://xexample.org/es/", "ftp://a.com/xyz#/", "http://b.com", "http://a.com?/x", "x://y://com/", "http:///es/",
        "http://é.example.org/es/ü", "http://a..com/x", "http://example.org/es/" + "y" * 5000]


def judged(url: str | None) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + (p or "")), h + (p or ""), v) for h, p, v in RULES
            if h and v and host and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(URLS)] + [(3, URLS[3], "h", "r")],
                                  "page_id long, url string, host string, rule string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judged(URLS[r.page_id]), URLS[r.page_id]
    none = urls.judge_urls(pages, rules.limit(0), otherwise="block").collect()
    assert {(r.rule, r.verdict) for r in none} == {(None, "block")}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
