"""Periodic stretches of words in whole texts, found while the words are appended.

A run is a stretch in which every word equals the one a fixed distance, its period, before it,
and which is at least two periods long. Texts are appended one after another to a stream of
word numbers, with a border between them that equals no word. Whenever a block of a power of
two words is complete, a catcher waits for it to come again two to four block lengths later:
each appended word ends one suffix of that length, which is compared with the two blocks that
it can repeat. A repeat is then followed word by word in both directions. If it is as long as
its distance it is a square, and squares of one period that touch are one run.

Words are appended in batches of whole texts, so every comparison is made for a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts

#: Words that a run has at least.
MIN_WORDS = 12
_SMALLEST_BLOCK = 2
#: Bytes of text that are appended at once; a longer text is appended alone.
_BATCH_BYTES = 1 << 22
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches from the hashes of their halves."""
    both = left * _MIX[0] + right
    return (both ^ both >> np.uint64(31)) * _MIX[1]


class _Known:
    """The runs found so far, by their bounds; the smallest period of a stretch comes first."""

    def __init__(self):
        self.periods: dict[tuple[int, int], int] = {}

    def explains(self, block: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
        """Which repeats lie in a run whose period divides their distance, so that they say nothing new."""
        if not self.periods:
            return np.zeros(len(block), bool)
        runs = np.array([(a, b, p) for (a, b), p in self.periods.items()])
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        ends = np.maximum.accumulate(runs[:, 1])
        furthest = np.maximum.accumulate(np.where(runs[:, 1] == ends, np.arange(len(runs)), 0))
        at = np.searchsorted(runs[:, 0], block, side="right") - 1
        return (at >= 0) & (ends[at] >= block + distance + size) & (distance % runs[furthest[at], 2] == 0)


def _caught(suffixes: np.ndarray, size: int, known: _Known) -> tuple[np.ndarray, np.ndarray]:
    """Starts of completed blocks and the distances at which they come again.

    Row r of the grid holds the stretches that start in block r, so the rows two and three
    further on are the appended words that the catcher of a block watches. The smallest
    blocks also watch the words before those.
    """
    rows = -(-len(suffixes) // size)
    grid = np.zeros(rows * size, suffixes.dtype)
    grid[:len(suffixes)] = suffixes
    grid = grid.reshape(rows, size)
    blocks, distances = [], []
    for ahead in range(0 if size == _SMALLEST_BLOCK else 2, 4):
        row, col = np.nonzero(grid[ahead:] == grid[:max(rows - ahead, 0), :1])
        block, distance = row * size, ahead * size + col
        new = (distance > 0) & ~known.explains(block, distance, size)
        blocks.append(block[new])
        distances.append(distance[new])
    return np.concatenate(blocks), np.concatenate(distances)


def _stretches(words: np.ndarray, first: int, end: int, distance: int) -> Iterator[tuple[int, int]]:
    """Maximal stretches within the bounds whose words all come again at the distance."""
    end = min(end, len(words) - distance)
    differ = first + np.flatnonzero(words[first:end] != words[first + distance:end + distance])
    for before, after in pairwise([first - 1, *differ.tolist(), end]):
        yield before + 1, after


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """``start, length, period`` rows of all runs in a stream of word numbers, by start and period.

    ``longest`` is the length of the longest text in the stream. ``min_words`` is 5 at least.
    """
    known = _Known()
    size = _SMALLEST_BLOCK
    suffixes = words.astype(np.uint64) + np.uint64(1)  # Zeros fill up the grid.
    suffixes = _joined(suffixes[:-1], suffixes[1:])
    while len(suffixes) and (size == _SMALLEST_BLOCK or 4 * size <= longest):
        block, distance = _caught(suffixes, size, known)
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        joins = (np.diff(block) == size) & (np.diff(distance) == 0)
        begins, stops = np.ones(len(block), bool), np.ones(len(block), bool)
        begins[1:], stops[:-1] = ~joins, ~joins
        first, last, apart = block[begins], block[stops], distance[begins]
        needed = np.maximum(min_words - apart, apart)
        possible = last - first + 3 * size - 2 >= needed
        for a, b, p, least in zip(*(x[possible].tolist() for x in (first, last, apart, needed)), strict=True):
            for start, end in _stretches(words, max(0, a - size + 1), b + 2 * size - 1, p):
                if end - start >= least:
                    known.periods.setdefault((start, end + p), p)
        suffixes = _joined(suffixes[:-size], suffixes[size:])
        size *= 2
    runs = np.array([(a, b - a, p) for (a, b), p in known.periods.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _read(texts: list[bytes | None], min_words: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text of one batch."""
    strings = pa.array([t or b"" for t in texts], pa.binary()).cast(pa.string())
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(strings))
    sizes = np.diff(np.asarray(split.offsets))
    spelled = split.flatten()
    whole = pc.not_equal(spelled, "")  # An empty text has one empty word.
    texts_of = np.repeat(np.arange(len(texts)), sizes)[whole.to_numpy(zero_copy_only=False)]
    spelled = spelled.filter(whole)
    sizes = np.bincount(texts_of, minlength=len(texts))
    coded = spelled.dictionary_encode()
    # A border follows each text; borders have numbers of their own.
    words = np.empty(len(spelled) + len(texts), np.int64)
    at = np.arange(len(spelled)) + texts_of
    borders = np.cumsum(sizes) + np.arange(len(texts))
    words[at] = np.asarray(coded.indices)
    words[borders] = len(coded.dictionary) + np.arange(len(texts))
    starts = borders - sizes
    runs = find_runs(words, int(sizes.max(initial=0)), min_words)

    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(repeated)[at] == 0
    kept = np.r_[0, np.cumsum(np.bincount(texts_of[stays], minlength=len(texts)))]
    lines = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), spelled.filter(pa.array(stays)))
    collapsed = pc.if_else(pa.array([t is None for t in texts], pa.bool_()), None, pc.binary_join(lines, " "))

    owner = np.searchsorted(borders, runs[:, 0])
    bounds = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))].astype(np.int32)
    fields = [runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2]]
    found = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds), found), collapsed


def mark_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the periodic runs of every whole text, and the text without the repeats.

    Words are separated by ASCII white space. Adds ``runs``, each with its first word (from 0),
    its length in words and its smallest period, by start and period; and ``collapsed``, the
    words joined by single spaces, without those that lie in a run behind its first period.

    Runs have ``min_words`` words and two periods at least, and no neighbouring word continues
    them. A null text has no runs and collapses to null; an empty one to an empty text.
    Repeated rows get a result each. Input columns named like a result column are replaced.
    No shuffle.
    """
    if min_words < 5:
        raise ValueError("runs of fewer than 5 words are not looked for")

    def apply(texts: list[bytes | None]) -> tuple[pa.Array, pa.Array]:
        ends = np.cumsum([len(t or b"") for t in texts]) // _BATCH_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        parts = [_read(texts[a:b], min_words) for a, b in pairwise(bounds)]
        return tuple(pa.concat_arrays(p) for p in zip(*parts, strict=True))

    added = T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return map_texts(docs, text, added, lambda: apply)
