"""Address rules against a plain search through all of them, on made-up addresses."""

import itertools
import re

import pytest

from bundlelake.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.example.com", "/d", "allow"), ("a.example.com", "/de", "block"), ("example.com", "", "allow"), ("Org", "/fr/x/y", "block"),
    ("org", "/fr/x/", "block"), ("org", "/fr/x/", "allow"),
]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if f".{host}".endswith(f".{r[0].lower()}") and path.startswith(r[1])]
    best = max(fits, key=lambda r: (r[0].count("."), len(r[1]), r[2] == "block"), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_longest_rule_decides(spark):
    hosts = ["x.net", "example.net", "EXAMPLE.net", "a.b.example.net", "notexample.net", "example.com", "a.example.com", "b.a.example.com", "org", "w.org", "Ünet.ORG", "net:80", "", "net.", "exämple.com"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/de/", "/de/x#top", "/dx", "/d", "/fr/x/y/z", "/fr/x/", "//fr/", "/fr\n/", "?/fr/", "/EN/"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "net/", "://net/", "a://b.net://example.net/en/", "http:/net/", "x" * 100_000 + "://org/fr/", "http://org/" + "fr/" * 40_000]
    urls += ["http://" + "a." * 20_000 + "net/", urls[0]]
    pages = spark.createDataFrame([(i, u, "rule", "host") for i, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, RULES).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}


def test_default_empty_table_and_bound(spark):
    pages = spark.createDataFrame([(None, "http://x.de/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, RULES, "block").collect()] == [(None, "x.de", "/", None, "block")]
    assert judge_urls(pages.limit(0), []).collect() == []
    with pytest.raises(ValueError):
        judge_urls(pages, [("a", "/", "allow")] * 200_001)
