"""Allow and block lists for URLs, held as one trie over reversed host labels and path segments.

A rule names a host and a path prefix. It fits that host and all its subdomains when the
URL's path starts with the rule's path. Of the rules that fit, the longest wins: the one
with most host labels, then the longest path.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts
from tweetlab.session import ship_package

ALLOW, BLOCK = "allow", "block"
_HOST_TABLE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Characters of all rules together. The trie is sent to every executor, so its size is
#: checked; longer lists belong in a join on the host.
MAX_RULE_CHARS = 64_000_000


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


class _Path:
    """Rules below one path: by the next whole segment, and by the unfinished tail they end in."""

    __slots__ = ("lengths", "segments", "tails")

    def __init__(self):
        self.segments: dict[bytes, _Path] = {}
        self.tails: dict[bytes, tuple[str, str]] = {}
        self.lengths: list[int] = []

    def add(self, path: bytes, rule: Rule) -> None:
        *whole, tail = path.split(b"/")
        node = self
        for segment in whole:
            node = node.segments.setdefault(segment, _Path())
        if len(tail) not in node.lengths:
            insort(node.lengths, len(tail))
        if tail not in node.tails or rule.verdict == BLOCK:
            node.tails[tail] = (rule.host + rule.path, rule.verdict)

    def longest(self, path: bytes) -> tuple[str, str] | None:
        node, best = self, None
        for segment in path.split(b"/"):
            if node.tails:
                ends = (segment[:n] for n in reversed(node.lengths) if n <= len(segment))
                best = next((node.tails[e] for e in ends if e in node.tails), best)
            if segment not in node.segments:
                break
            node = node.segments[segment]
        return best


class _Host:
    __slots__ = ("labels", "paths")

    def __init__(self):
        self.labels: dict[bytes, _Host] = {}
        self.paths: _Path | None = None


class RuleTrie:
    """Rules by host label from the top-level domain down, then by path segment."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Host()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.encode().translate(_HOST_TABLE).split(b".")):
                node = node.labels.setdefault(label, _Host())
            node.paths = node.paths or _Path()
            node.paths.add(rule.path.encode(), rule)

    def match(self, host: bytes, path: bytes) -> tuple[str, str] | None:
        """``(rule, verdict)`` of the longest rule that fits, or None."""
        node, best = self.root, None
        for label in reversed(host.split(b".")):
            node = node.labels.get(label)
            if node is None:
                break
            if node.paths is not None:
                best = node.paths.longest(path) or best
        return best


def split_url(url: bytes | None) -> tuple[bytes, bytes]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    _, found, rest = (url or b"").partition(b"://")
    if not found:
        return b"", b""
    rest = rest.partition(b"#")[0].partition(b"?")[0]
    host, slash, path = rest.partition(b"/")
    return host.translate(_HOST_TABLE), slash + path


def filter_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url",
                default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rule`` is the winning rule as host and path, null where none fits; the verdict is
    then ``default``. Between an allow and a block rule for the same host and path the
    block rule wins. A null URL, or one without ``://``, has an empty host and path and
    fits no rule. Repeated rows get a result each; an empty table gives an empty table;
    input columns named like a result column are replaced.
    """
    rules = list(rules)
    size = sum(len(r.host) + len(r.path) for r in rules)
    if size > MAX_RULE_CHARS:
        raise ValueError(f"{size} characters of rules are too many to send to every executor")
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(rules)
    added = T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")])

    def start():
        trie = RuleTrie(shared.value)

        def apply(urls):
            split = [split_url(u) for u in urls]
            found = [trie.match(h, p) or (None, default) for h, p in split]
            return ([h.decode() for h, _ in split], [p.decode() for _, p in split],
                    [r for r, _ in found], [v for _, v in found])

        return apply

    return map_texts(pages, url, added, start)
