"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within three bits of each other are found by meeting in the middle. One of four
blocks of 16 bits is left out in turn. Two fingerprints that differ in up to three bits
differ in at most two of the other 48 bits when the block left out holds one of the
differences, and then some value lies within one bit, half the remaining distance, of
both. So every distinct fingerprint emits the 49 values within one bit of itself for each
of the four blocks, equal values meet in a shuffle, and pairs that meet are verified.

The values that share a meeting point agree in 48 bits up to one flip, so a meeting point
never gathers more than 49 x 65,536 fingerprints, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts, written
from tweetlab.operators.components import components
from tweetlab.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BLOCKS = 4
_BLOCK_BITS = 64 // _BLOCKS
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1
_ALL = (1 << 64) - 1
#: Members of a meeting point are compared in pairs up to this number, and looked up beyond it.
_COMPARED = 64


def shingle_hashes(text: bytes | None, size: int = SHINGLE_WORDS) -> list[int]:
    """Hashes of all runs of ``size`` words, repeats included; fewer words make one run."""
    words = text.lower().split() if text else []
    if not words:
        return []
    runs = zip(*(words[i:] for i in range(size)), strict=False) if len(words) > size else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(r), _SEED) for r in runs]


def fingerprint(hashes: list[int]) -> int:
    """Bit by bit, what over half of the hashes have set; zero for no hashes."""
    if not hashes:
        return 0
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros((8, 8), np.int64)
    for i in range(8):
        ones[i] = np.bincount(octets[:, i], minlength=256) @ _OCTET_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").tobytes(), "little")


_OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     column: str = "simhash") -> DataFrame:
    """``docs`` with ``column``, the 64-bit fingerprint of each whole text as a signed long.

    Null, empty and all-space texts have fingerprint zero.
    """
    added = T.StructType([T.StructField(column, T.LongType())])

    def start():
        return lambda texts: (np.array([fingerprint(shingle_hashes(t, shingle_words)) for t in texts],
                                       np.uint64).view(np.int64),)

    return map_texts(docs, text, added, start)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _meeting_points(value: Column) -> Column:
    """Values within one bit of ``value`` outside each block left out; that block holds its number."""
    points = []
    for block in range(_BLOCKS):
        inside = _BLOCK_MASK << (block * _BLOCK_BITS)
        tag = (block + 1) << (block * _BLOCK_BITS)
        flips = [0, *(1 << i for i in range(64) if not inside >> i & 1)]
        kept = value.bitwiseAND(F.lit(_signed(~inside & _ALL)))
        points.append(F.transform(F.lit([_signed(tag ^ f) for f in flips]), kept.bitwiseXOR))
    return F.explode(F.concat(*points))


def _compare(at: np.ndarray, value: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified links inside small runs of equal ``at``: each member with the next ones in turn."""
    here, gap = np.arange(len(at)), 1
    while len(here):
        here = here[here + gap < len(at)]
        here = here[at[here] == at[here + gap]]
        near = here[np.bitwise_count(value[here] ^ value[here + gap]) <= MAX_BITS]
        yield value[near], value[near + gap]
        gap += 1


def _look_up(point: int, value: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a large meeting point, found without comparing its members in pairs.

    Members are in cells by the bits of the block left out. Outside it two members differ in
    at most two bits, so all members of a cell and of a cell one bit away are linked, and one
    member can speak for its cell. Members that agree with the point itself are at most one
    bit from any other there, and reach cells two bits away; among themselves, three bits.
    """
    for block in range(_BLOCKS):
        shift = np.uint64(block * _BLOCK_BITS)
        if point >> int(shift) & _BLOCK_MASK != block + 1:
            continue
        away = np.bitwise_count((value ^ np.uint64(point)) & np.uint64(~(_BLOCK_MASK << int(shift)) & _ALL))
        members, away = value[away <= 1], away[away <= 1]
        cell = (members >> shift & np.uint64(_BLOCK_MASK)).astype(np.int64)
        speaker = np.zeros(_BLOCK_MASK + 1, np.uint64)
        filled = np.zeros(_BLOCK_MASK + 1, bool)
        speaker[cell], filled[cell] = members, True
        yield members, speaker[cell]
        centre = np.zeros(_BLOCK_MASK + 1, bool)
        centre[cell[away == 0]] = True
        at_centre = np.zeros(_BLOCK_MASK + 1, np.uint64)
        at_centre[cell[away == 0]] = members[away == 0]
        cells, centres = np.flatnonzero(filled), np.flatnonzero(centre)
        for bits in (1, 2, 3):
            for flipped in combinations(range(_BLOCK_BITS), bits):
                flip = sum(1 << i for i in flipped)
                if bits == 1:
                    hit = cells[filled[cells ^ flip] & (cells < cells ^ flip)]
                    yield speaker[hit], speaker[hit ^ flip]
                elif bits == 2:
                    hit = centres[filled[centres ^ flip]]
                    yield at_centre[hit], speaker[hit ^ flip]
                else:
                    hit = centres[centre[centres ^ flip] & (centres < centres ^ flip)]
                    yield at_centre[hit], at_centre[hit ^ flip]


def links_at_points(at: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Distinct links, as two columns, among fingerprints that meet; both arrays sorted by ``at``."""
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    sizes = np.diff(np.r_[starts, len(at)])
    several = np.repeat((sizes > 1) & (sizes <= _COMPARED), sizes)
    found = list(_compare(at[several], value[several]))
    for i in np.flatnonzero(sizes > _COMPARED):
        found += _look_up(int(at[starts[i]]), np.unique(value[starts[i]:starts[i] + sizes[i]]))
    pairs = np.concatenate([np.zeros((0, 2), np.uint64), *(np.stack(f, 1) for f in found)])
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    pairs.sort(axis=1)
    return np.unique(pairs, axis=0)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by meeting point; the last point of a batch waits for the next."""
    def linked(rows):
        pairs = links_at_points(*rows).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

    waiting = []
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)])
        if not rows.shape[1]:
            continue
        last = np.flatnonzero(rows[0] != rows[0, -1])
        if not len(last) and waiting and waiting[-1][0, -1] == rows[0, -1]:
            waiting.append(rows)
            continue
        cut = last[-1] + 1 if len(last) else 0
        whole = np.concatenate([*waiting, rows[:, :cut]], axis=1)
        waiting = [rows[:, cut:]]
        if whole.shape[1]:
            yield linked(whole)
    if waiting:
        yield linked(np.concatenate(waiting, axis=1))


#: Fingerprints whose meeting points one task emits.
_VALUES_IN_TASK = 20_000


def near_pairs(fingerprints: DataFrame, column: str = "simhash") -> DataFrame:
    """``a, b``: links that connect all fingerprints within three bits of each other.

    Repeated fingerprints count once and null ones not at all. Two fingerprints are in one
    component of the result exactly when a chain of steps of at most three bits joins them.
    """
    ship_package(fingerprints.sparkSession)
    value = written(fingerprints.select(F.col(column).alias("value")).filter("value is not null").distinct(), "values")
    # Each value meets others at many points, so few rows already make a full task.
    tasks = max(fingerprints.sparkSession.sparkContext.defaultParallelism, value.count() // _VALUES_IN_TASK)
    return (value.repartition(tasks).select(_meeting_points(F.col("value")).alias("at"), "value")
            .repartition("at").sortWithinPartitions("at", "value")
            .mapInArrow(_meet, "a long, b long"))


def _fingerprints(docs: DataFrame, text: str, key: str, shingle_words: int) -> DataFrame:
    return written(with_fingerprint(docs.select(key, text), text, shingle_words).select(key, "simhash"), "simhash")


def _grouped(marked: DataFrame, key: str) -> DataFrame:
    """``simhash, first, component``: each distinct fingerprint with its least key and its group."""
    first = marked.groupBy("simhash").agg(F.min(key).alias("first"))
    groups = components(near_pairs(first)).withColumnRenamed("node", "simhash")
    return first.join(groups, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``<key>, simhash, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most three bits, the
    row's own included. Exact copies share a fingerprint, so groups of copies are reduced to
    one node before anything is compared. Null and empty texts form a group of their own
    with whatever has few bits set. Rows without a key get the component of their
    fingerprint, null if no row of it has a key; an empty table gives an empty result.
    """
    marked = _fingerprints(docs, text, key, shingle_words)
    grouped = _grouped(marked, key)
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    owner = grouped.join(least, "component").select("simhash", "component_id")
    return marked.join(owner, "simhash").select(key, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that are first, by key, in their group of near duplicates.

    Rows that repeat a key are judged each by its own text: one row of every group stays.
    Rows without a key cannot be told apart and all stay.
    """
    known = docs.filter(F.col(key).isNotNull())
    least = (_grouped(_fingerprints(known, text, key, shingle_words), key)
             .groupBy("component").agg(F.min(F.struct("first", "simhash")).alias("least"))
             .select(F.col("least.first").alias(key), F.col("least.simhash").alias("_simhash")))
    kept = (with_fingerprint(known, text, shingle_words, "_simhash").join(least, [key, "_simhash"], "left_semi")
            .dropDuplicates([key, "_simhash"]))
    return kept.select(docs.columns).union(docs.filter(F.col(key).isNull()))
