"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Every run of 13 consecutive words of a benchmark item is a test string. Texts are brought
to one form first (lower-case words with one space between), so a search over bytes finds
word runs. The search looks at one block of bytes at the end of a window: a shift table
says how far the window can move without missing a string, a bucket keyed by that block
names the strings that could end there, and a direct comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts, words_of, written
from tweetlab.session import ship_package

#: Consecutive words that count as a copied passage; shorter items count as a whole.
WINDOW_WORDS = 13
#: A document is contaminated when at least this share of its words lies in such passages.
HIT_SHARE = 0.05
#: Characters of benchmark text searched for in one pass. This bounds what is collected and
#: sent to the executors; a larger benchmark is searched for in several passes.
PASS_CHARS = 2_000_000
_BLOCK_BYTES = 16


def spaced(words: list[bytes]) -> bytes:
    """The words with a space before, between and after them."""
    return b" %b " % b" ".join(words) if words else b""


def windows(text: bytes | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """The word runs that a text is searched by: all of ``size`` words, or the whole short text."""
    words = words_of(text)
    return {spaced(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class _Search:
    """Shift table and buckets for strings of similar length."""

    def __init__(self, strings: Iterable[bytes]):
        strings = list(strings)
        self.width = min(map(len, strings))
        self.block = min(_BLOCK_BYTES, self.width)
        self.far = self.width - self.block + 1
        shift: dict[bytes, int] = {}
        bucket: dict[bytes, list[bytes]] = defaultdict(list)
        for s in strings:
            bucket[s[self.width - self.block:self.width]].append(s)
            for end in range(self.block, self.width):
                block = s[end - self.block:end]
                shift[block] = min(shift.get(block, self.far), self.width - end)
        self.table = {b: (shift.get(b, self.far), bucket.get(b, ())) for b in shift.keys() | bucket.keys()}

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        known, width, block, far = self.table.get, self.width, self.block, self.far
        end, size = width, len(text)
        while end <= size:
            entry = known(text[end - block:end])
            if entry is None:
                end += far
                continue
            for s in entry[1]:
                if text.startswith(s, end - width):
                    yield end - width, s
            end += entry[0]


class PatternSearch:
    """All occurrences of many strings; strings are grouped by length, since the shortest bounds the shift."""

    def __init__(self, strings: Iterable[bytes]):
        groups = defaultdict(list)
        for s in strings:
            groups[len(s).bit_length()].append(s)
        self.searches = [_Search(g) for g in groups.values()]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """``(start, string)`` of every occurrence, overlapping ones included."""
        for search in self.searches:
            yield from search.find(text)


_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("_hit_runs", T.ArrayType(T.LongType())),
    T.StructField("_hit_items", T.ArrayType(T.StringType())),
])


def _search_pass(docs: DataFrame, text: str, items: list[tuple[str, bytes]], size: int) -> DataFrame:
    """Hit word runs (first and end word, flattened) and item ids of one part of the benchmark."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(items)

    def start():
        owners = defaultdict(set)
        for item, item_text in shared.value:
            for w in windows(item_text, size):
                owners[w].add(item)
        search = PatternSearch(owners)

        def apply(texts):
            counts, runs, found = [], [], []
            for t in texts:
                words = words_of(t)
                whole = spaced(words)
                hits = list(search.find(whole))
                counts.append(len(words))
                if not hits:
                    runs.append([])
                    found.append([])
                    continue
                before = np.flatnonzero(np.frombuffer(whole, np.uint8) == 32)
                first = np.searchsorted(before, [at for at, _ in hits])
                last = first + [s.count(b" ") - 1 for _, s in hits]
                runs.append(_joined(first, last))
                found.append(sorted(set().union(*(owners[s] for _, s in hits))))
            return counts, runs, found

        return apply

    return map_texts(docs, text, _FOUND, start)


def _joined(first: np.ndarray, end: np.ndarray) -> list[int]:
    """Overlapping or touching runs made one, as first, end, first, end, ..."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(end[order])
    opens = np.flatnonzero(np.r_[True, first[1:] > reach[:-1]])
    closes = np.r_[opens[1:] - 1, len(first) - 1]
    return np.stack([first[opens], reach[closes]], 1).ravel().tolist()


def _count_hits(runs: Column) -> Column:
    """Words covered by the runs of all passes."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(runs) - 2, F.lit(2)),
                        lambda i: F.struct(F.get(runs, i).alias("first"), F.get(runs, i + 1).alias("end")))
    pairs = F.when(F.size(runs) > 0, pairs)
    walk = F.aggregate(
        F.array_sort(pairs), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, r: F.struct((a["n"] + F.greatest(r["end"] - F.greatest(a["reach"], r["first"]), F.lit(0)))
                              .alias("n"), F.greatest(a["reach"], r["end"]).alias("reach")))
    return F.coalesce(walk["n"], F.lit(0).cast("long"))


def _passes(benchmark: DataFrame, item_id: str, text: str, pass_chars: int) -> Iterator[list[tuple[str, bytes]]]:
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")) \
                     .filter("item is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // pass_chars)
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        yield [(r.item, r.text.encode()) for r in rows.collect()]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window_words: int = WINDOW_WORDS,
                       hit_share: float = HIT_SHARE, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds ``n_words``; ``n_hit``, the words inside copied passages; ``items``, the sorted
    ids of the benchmark items they come from; and ``contaminated``, true when there is a
    hit and hits make up at least ``hit_share`` of the words.

    A null or empty text has no words and no hits. Benchmark rows without an id or without
    words match nothing; repeated items count once. Repeated documents get a result each.
    Input columns named like a result column are replaced. One pass over the documents
    serves a benchmark of up to ``pass_chars`` characters; beyond it the documents, with
    their hits so far, are written once for each further pass.
    """
    found = None
    for items in _passes(benchmark, item_id, item_text, pass_chars):
        if found is None:
            found = _search_pass(docs, text, items, window_words)
        else:
            before = written(found, "decontamination").withColumnsRenamed(
                {"_hit_runs": "_runs_before", "_hit_items": "_items_before"})
            found = _search_pass(before, text, items, window_words).withColumns({
                "_hit_runs": F.concat("_runs_before", "_hit_runs"),
                "_hit_items": F.concat("_items_before", "_hit_items")}).drop("_runs_before", "_items_before")
    if found is None:
        found = _search_pass(docs, text, [], window_words)
    share = F.lit(hit_share) * F.col("n_words")
    return (found.drop("n_hit", "items", "contaminated")
            .withColumn("n_hit", _count_hits(F.col("_hit_runs")))
            .withColumn("items", F.array_sort(F.array_distinct("_hit_items")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share))
            .drop("_hit_runs", "_hit_items"))


def digest(items: Column) -> Column:
    """SHA-256, in lower-case hex, of comma-joined ids."""
    return F.sha2(F.array_join(items, ","), 256)
