"""URL parts, rules, segmentation of hosts and verdicts on urls that no rule fits."""

from __future__ import annotations

import re

from tillroll.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _expected(url):
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark, tables):
    urls = [None, "", "no scheme", "http://", "http://COM/", "http://com", "a://b://c/d", "http://x\ny.com/\n?q", "http://www.example.com/en/1#a",
            "http://m.EXAMPLE.com/en/?x", "http://example.com/EN/", "http://notexample.com/en/", "http://a.net/es/", "http://net/fr", "http://É.com?x=/en/"]
    urls += [r.url for r in spark.read.parquet(f"{tables}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "the cheap pills farm text", "x") for i, u in enumerate(urls)], "page_id int, url string, html string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in rows.items()} == {i: _expected(u) for i, u in enumerate(urls)}
    assert all(r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block") for r in rows.values())


def test_hosts_fall_into_words():
    counts = {"cheap": 50, "pills": 40, "pill": 20, "s": 5, "he": 90, "a": 400}
    assert url_filter.segment("cheappills", counts, 10000) == ["cheap", "pills"]
    assert url_filter.segment("xyzcheap", counts, 10000) == ["xyz", "cheap"]
    assert url_filter.segment("", counts, 10) == []


def test_words_of_blocked_hosts_decide_elsewhere(spark):
    """Invented hosts: words known from blocked ones come back run together under another domain."""
    urls = [f"http://{w}.com/en/" for w in ("garden", "music", "gardenmusic")] * 5 + [f"http://{w}.net/es/" for w in ("cheap", "pills", "pillsfarm")] * 5
    urls += ["http://cheappills.org/x/", "http://musicgarden.org/x/"]
    pages = spark.createDataFrame([(i, u, "garden music <b>cheap</b> pills farm " * 9) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert (found[30].verdict, found[31].verdict) == ("block", "allow")


def test_a_rules_own_words_teach_nothing(spark):
    """Invented urls: all that rules block are under net, yet other words decide about the rest of net."""
    urls = [f"http://{w}.com/en/{i}" for i in range(5) for w in ("garden", "music")] + [f"http://{w}.net/es/{i}" for i in range(5) for w in ("cheap", "pills")]
    urls += ["http://garden.net/de/", "http://musicgarden.net/it/", "http://pills.net/de/"]
    pages = spark.createDataFrame([(i, u, "garden music cheap pills " * 9) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, RULES).collect()}
    assert [found[i] for i in (20, 21, 22)] == ["allow", "allow", "block"]


def test_long_words_in_hosts():
    word = "donaudampfschifffahrtsgesellschaft"
    assert url_filter.segment(word + "pills", {word: 3, "pills": 40}, 10000) == [word, "pills"]


def test_no_pages_and_no_rules(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
    pages = spark.createDataFrame([(1, "http://a.b/", None)], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, {}).first().verdict == "allow"
