import time
from itertools import product

from tweetlab.llm.url_filter import Rule, RuleTrie, filter_urls, split_url

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
         Rule("block", "example.org", "/fr/pre")]


def brute_force(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return best and (best.host + best.path, best.verdict)


def test_trie_equals_brute_force():
    trie = RuleTrie(RULES)
    hosts = ["net", "example.net", "a.example.net", "xexample.net", "example.com", "org", "b.example.org",
             ".net", "net.", "", "com"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/fr/", "/fr/prefix/x", "/fr/pre", "/fr/pr", "/de/a", "//en/"]
    for host, path in product(hosts, paths):
        assert trie.match(host.encode(), path.encode()) == brute_force(host, path), (host, path)


def test_very_long_segments():
    trie = RuleTrie([*RULES, Rule("allow", "net", "/" + "a" * 2_000)])
    start = time.perf_counter()
    assert trie.match(b"net", b"/" + b"a" * 5_000_000) == ("net/" + "a" * 2_000, "allow")
    assert trie.match(b"net", b"/b" * 1_000_000) == ("net/", "block")
    assert time.perf_counter() - start < 1


def test_url_parts():
    assert split_url(b"HTTP://A.Example.COM?x=/y") == (b"a.example.com", b"")
    assert split_url("https://É.fr/A/b?c#d".encode()) == ("É.fr".encode(), b"/A/b")
    assert split_url(b"a.com/x") == split_url(None) == split_url(b"") == (b"", b"")


def test_rows_nulls_repeats_and_clashing_names(spark):
    rows = [(1, "http://a.example.net/en/1", "old"), (2, None, "old"), (2, None, "old"), (3, "http://x.net/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, Verdict string")
    got = filter_urls(pages, RULES)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in got.collect()) == [
        (1, "example.net/en/", "allow"), (2, "", "allow"), (2, "", "allow"), (3, "net/", "block")]
    assert filter_urls(pages.limit(0), RULES).count() == 0
