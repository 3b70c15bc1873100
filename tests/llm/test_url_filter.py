"""Address rules and term hits against direct versions."""

import random
import re

from acctlens.llm import url_filter

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/")]


def test_cases(spark):
    want = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.example.com/de/a#b": ("x.example.com", "/de/a", "example.com/de/", "block"),
        "http://spam.org/fr/": ("spam.org", "/fr/", "org/fr/", "allow"),
        "http://spam.example.com/": ("spam.example.com", "/", None, "block"),
        "http://spammer.example.com/": ("spammer.example.com", "/", None, "allow"),
        "http://free.example.com/free": ("free.example.com", "/free", None, "allow"),
        "http://free-bets.example.com/": ("free-bets.example.com", "/", None, "block"),
        "http://a.com?poker/bets": ("a.com", "", None, "block"),
        "http://a.com/search?q=casino+bonus": ("a.com", "/search", None, "block"),
        "http://a.com/search?q=casino%20bonus": ("a.com", "/search", None, "block"),
        "http://a.com/#porn": ("a.com", "/", None, "block"),
        "porn.example.com/xxx": ("", "", None, "block"),
        "http://adult-x.com/1?page=2": ("adult-x.com", "/1", None, "block"),
        "http://shop.example.com/free-range-farm-eggs": (
            "shop.example.com", "/free-range-farm-eggs", None, "allow"),
        "http://music.example.com/free-track/12": (
            "music.example.com", "/free-track/12", None, "allow"),
        "http://x.com/free/status/1": ("x.com", "/free/status/1", None, "allow"),
        "http://essex.example.com/adult-education": (
            "essex.example.com", "/adult-education", None, "allow"),
        "http://help.org/gambling": ("help.org", "/gambling", None, "allow"),
        "http://freepornvideos.example.com": ("freepornvideos.example.com", "", None, "block"),
        "http://sexcams.example.com": ("sexcams.example.com", "", None, "block"),
        "http://a.com/?q=online+gambling": ("a.com", "/", None, "block"),
        "http://a.de/sportwetten_bonus": ("a.de", "/sportwetten_bonus", None, "block"),
        "http://free.com/1?page=2&ref=x": ("free.com", "/1", None, "allow"),
        "http://a.org/fr/?q=porn": ("a.org", "/fr/", "org/fr/", "allow"),
        "ftp://h\n/p\nq://z": ("h\n", "/p\nq://z", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "own") for i, url in enumerate(want)]
    pages = spark.createDataFrame([*rows, rows[0], (None, None, None)],
                                  "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, RULES).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        if row.page_id is not None:
            url = rows[row.page_id][1]
            assert (row.host, row.path, row.rule, row.verdict) == want[url], url
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert url_filter.judge_urls(pages, terms={}).where("verdict = 'block'").count() == 0


def test_terms_match_direct_search():
    rng = random.Random(0)
    terms = {"sex", "bets", "free bets", "freebets", "porn", "xxx", "adult"}
    finder = url_filter.term_finder(dict.fromkeys(terms, 1))
    parts = [*terms, "-", ".", "/", "é", "a", "_", "7", "", " ", "free"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=6))
        want = {t for t in terms if t in text and (t in url_filter.STEMS or re.search(
            rf"(?<![^\W_]){t}(?![^\W_])", text))}
        assert url_filter.terms_in(text, finder) == want
