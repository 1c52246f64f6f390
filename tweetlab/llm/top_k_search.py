"""Exact top-k inner-product search with Fagin's threshold algorithm.

Vectors are cut into blocks. In a block every dimension has a list of its vectors sorted by
that component, once, and the queries stream past it. A query reads the lists from its favourable end, in steps, scores each
vector it meets for the first time, and stops once no unseen vector can beat its k-th best:
an unseen vector scores at most the sum of what the lists hold at the depth reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlab.llm.common import written
from tweetlab.session import ship_package

#: Vectors that a task holds and sorts at a time, and queries that pass them in one task. More
#: queries than that are dealt to several tasks, each with a copy of the block.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 262_144
_FIRST_STEP = 64
_EXACT = float(1 << 53)


def threshold_search(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, k: int,
                     own: int | None = None) -> list[tuple[int, int]]:
    """``(id, score)`` of the k best vectors, ties to the smaller id, without the query's own.

    ``order`` has, for each dimension, the positions of the vectors by falling component.
    """
    n = len(ids)
    used = np.flatnonzero(query)
    up, down = used[query[used] > 0], used[query[used] < 0]
    seen = np.zeros(n, bool)
    best_ids, best_scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    at, step = 0, _FIRST_STEP
    while at < n:
        to = min(n, at + step)
        if len(used):
            met = np.zeros(n, bool)
            met[order[up, at:to]] = True
            met[order[down, n - to:n - at]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
        else:
            new, to = np.arange(n), n
        scores, new_ids = vectors[new] @ query, ids[new]
        if own is not None:
            other = new_ids != own
            scores, new_ids = scores[other], new_ids[other]
        if len(best_ids) == k:
            good = scores >= best_scores[-1]
            scores, new_ids = scores[good], new_ids[good]
        best_ids, best_scores = np.r_[best_ids, new_ids], np.r_[best_scores, scores]
        top = np.lexsort((best_ids, -best_scores))[:k]
        best_ids, best_scores = best_ids[top], best_scores[top]
        if to == n:
            break
        bound = (query[up] * vectors[order[up, to], up]).sum() + (query[down] * vectors[order[down, n - 1 - to], down]).sum()
        if len(best_ids) == k and bound < best_scores[-1]:
            break
        at, step = to, step * 2
    return list(zip(best_ids.tolist(), map(int, best_scores.tolist()), strict=True))


class _Block:
    """Vectors of one length with their sorted lists."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy()
        self.whole = np.stack(rows["vector"].to_list())
        self.order = np.argsort(self.whole, axis=0)[::-1].T
        self.floats = self.whole.astype(float)
        self.largest = _largest(self.whole)

    def search(self, queries: pd.DataFrame, k: int) -> Iterator[tuple[int, int, int]]:
        q = np.stack(queries["vector"].to_list())
        exact = self.largest * _largest(q) * q.shape[1] < _EXACT
        q, v = (q.astype(float), self.floats) if exact else (q.astype(object), self.whole.astype(object))
        for own, query in zip(queries["id"].to_numpy(), q, strict=True):
            for found, score in threshold_search(query, v, self.ids, self.order, k, own):
                yield int(own), found, score


def _largest(vectors: np.ndarray) -> int:
    return max(abs(int(vectors.max())), abs(int(vectors.min())))


def top_k(vectors: DataFrame, is_query: str, k: int = 10, key: str = "vec_id", vector: str = "vector",
          block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id, rank, <key>, score``: each query's k largest inner products with other rows.

    ``vectors`` has whole-number components (``array<bigint>``). Rows that meet the SQL
    condition ``is_query`` are the queries; every row but the query's own is a candidate.
    Ties go to the smaller key. Rows with a null key, a null or empty vector or a null component take no
    part, and vectors of different length are never compared. Of rows that repeat a key
    with the same vector one counts. An empty table gives an empty result.

    Each block of vectors is shuffled once, the queries go to every block, and only the k best
    of a query in a block are shuffled again.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = (vectors.filter(F.col(key).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
              .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"),
                      F.expr(is_query).alias("asks")).distinct())
    usable = written(usable, "vectors")
    n, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    parts = max(1, -(-n // block_vectors), min(n // 512, spark.sparkContext.defaultParallelism))
    query_parts = max(1, -(-n_queries // block_queries))
    length = F.size("vector").alias("length")
    part = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = (usable.select("id", "vector", length, part(parts, 2).alias("part"), F.lit(False).alias("asks"))
            .withColumn("query_part", every(query_parts)))
    asked = (usable.filter("asks").select("id", "vector", length, F.lit(True).alias("asks"), part(query_parts, 1).alias("query_part"))
             .withColumn("part", every(parts)))
    keys = ["length", "query_part", "part"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, seen, block = None, [], None
        for batch in batches:
            for (*key, asks), rows in batch.groupby([*keys, "asks"]):
                if key != now:
                    now, seen, block = key, [], None
                if not asks:
                    seen.append(rows)
                    continue
                if block is None and seen:
                    block, seen = _Block(pd.concat(seen)), []
                if block:
                    yield pd.DataFrame(list(block.search(rows, k)), columns=["query_id", "found", "score"])

    # A block's vectors come first, then its queries.
    found = (held.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, "asks")
             .mapInPandas(search, "query_id long, found long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score"))


def whole_components(vector: str, factor: int = 1024) -> Column:
    """``floor(factor * x)`` of each component; null where one is null or not finite."""
    x = F.col(vector).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * factor).cast("long")))
