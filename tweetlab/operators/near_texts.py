"""Clusters of texts that share nearly all of their words.

Texts are sorted in several orders. Each order draws a few words of every text by chance, in the
same way for all, and begins with them; texts with nearly the same words mostly draw the same ones
and come to stand close together. Each text is compared with some that stand before it, so a group
of any size costs a fixed number of comparisons for each text. What is sorted is one number for each
text and order; the texts themselves are fetched for pairs that look alike.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.functions.text import tokenize
from tweetlab.operators.components import components
from tweetlab.operators.skew import join_facts
from tweetlab.session import materialised, ship_package

log = logging.getLogger(__name__)

#: Orders that the texts are sorted in (at most 16), and words that each of them draws.
ORDERS, DRAWN = 8, 15
#: Texts before each one that it is compared with, and how many of them are checked word by word at most:
#: those with the most drawn words in common, if there are at least so many.
BEFORE, CHECKED, ALIKE = 16, 6, 10


@F.pandas_udf(T.ArrayType(T.LongType()))
def _sort_keys(words: pd.Series) -> pd.Series:
    """A text's place in each order, from the hashes of its words: four bits for the order and for each drawn word."""
    seeds = np.random.default_rng(42).integers(-2**63, 2**63 - 1, (ORDERS, DRAWN))
    starts = np.r_[0, np.cumsum(words.map(len))[:-1]].astype(int)
    hashes = np.concatenate(words.to_list())
    keys = np.empty((len(words), ORDERS), np.int64)
    for order in range(ORDERS):
        key = np.full(len(words), order, np.int64)
        for seed in seeds[order]:
            key = key << 4 | np.minimum.reduceat((hashes ^ seed) * np.int64(-0x61C8864680B583EB), starts) & 15
        keys[:, order] = key
    return pd.Series(list(keys))


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of their 16 four-bit parts the numbers differ."""
    bits = a ^ b
    bits = bits | bits >> 1
    return np.bitwise_count((bits | bits >> 2) & 0x1111111111111111)


def _neighbours(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows that stand close together and look alike, from sorted ``key, id`` rows."""
    last_keys, last_ids = np.empty(0, np.int64), np.empty(0, np.int64)
    for chunk in chunks:
        keys, ids = np.r_[last_keys, chunk["key"]], np.r_[last_ids, chunk["id"]]
        apart = np.full((BEFORE, len(keys)), 16, np.uint8)
        for back in range(1, min(BEFORE, len(keys) - 1) + 1):
            apart[back - 1, back:] = _differing(keys[back:], keys[:-back])
        apart[:, :len(last_keys)] = 16
        nearest = np.argsort(apart, axis=0, kind="stable")[:CHECKED]
        which, at = np.nonzero(np.take_along_axis(apart, nearest, axis=0) <= DRAWN - ALIKE)
        yield pd.DataFrame({"a": ids[at], "b": ids[at - nearest[which, at] - 1]})
        last_keys, last_ids = keys[-BEFORE:], ids[-BEFORE:]


def _look_alikes(texts: DataFrame) -> DataFrame:
    """``a, b``: pairs of ``id, text`` rows that may have nearly all words in common, each pair once."""
    ship_package(texts.sparkSession)
    keys = texts.select("id", F.explode(_sort_keys(_words("text"))).alias("key"))
    order = ["key", F.xxhash64("key", "id")]  # equal keys may be many: they are spread, and mixed anew in each order
    pairs = keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_neighbours, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _words(text: str) -> Column:
    """The distinct words of a text, as hashes."""
    return F.array_distinct(F.transform(tokenize(text), lambda w: F.xxhash64(w)))


def near_links(pairs: DataFrame, texts: DataFrame, shared: tuple[int, int] = (4, 5)) -> DataFrame:
    """The ``a, b`` pairs of ``id, text`` rows that have at least 4 of 5 of all their words in common."""
    words = texts.select("id", _words("text").alias("words"))
    ends = (pairs.join(words.select(F.col("id").alias("a"), F.col("words").alias("one")), "a")
            .join(words.select(F.col("id").alias("b"), F.col("words").alias("other")), "b"))
    both = F.size(F.array_intersect("one", "other"))
    either = F.size("one") + F.size("other") - both
    return ends.filter(both * shared[1] >= either * shared[0]).select("a", "b")


def text_clusters(rows: DataFrame, text: str = "cleaned_text") -> DataFrame:
    """``<text>, text_rows, cluster_text, cluster_rows`` for every distinct text with a word.

    A cluster holds all texts that chains of near ones join, and is named by its first text by
    bytes. Word order and repeated words do not matter. Logs how much of the table repeats.
    """
    counted = rows.groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("text_rows"))
    texts = materialised(counted.filter(F.size(tokenize("text")) > 0)
                         .select(F.monotonically_increasing_id().alias("id"), "text", "text_rows"), "texts")
    pairs = materialised(_look_alikes(texts), "pairs")
    paired = materialised(texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"), "paired")
    found = components(near_links(pairs, paired)).withColumnRenamed("node", "id")
    placed = materialised(paired.join(found, "id"), "placed")
    clusters = materialised(placed.groupBy("component").agg(
        F.min("text").alias("cluster_text"), F.sum("text_rows").alias("cluster_rows"), F.count(F.lit(1)).alias("n")), "clusters")
    n, n_rows = texts.agg(F.count(F.lit(1)), F.sum("text_rows")).first()
    if n:
        n -= clusters.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
        log.warning("%.1f %% of %d rows repeat an earlier row of their cluster", 100 * (1 - n / n_rows), n_rows)
    named = join_facts(placed, clusters, ["component"], "n").select("id", "cluster_text", "cluster_rows")
    return texts.join(named, "id", "left").select(
        F.col("text").alias(text), "text_rows", F.coalesce("cluster_text", "text").alias("cluster_text"),
        F.coalesce("cluster_rows", "text_rows").alias("cluster_rows"))
