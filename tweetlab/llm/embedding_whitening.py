"""Whitening of embeddings: uncorrelated components of equal spread, along the widest directions.

Every task reduces its centred vectors to a triangular factor by QR decomposition, one block
of rows after another, and the factors of all tasks are reduced to one in a tree. That factor
has the singular values and right singular vectors of the whole centred table, which a solver
for bidiagonal matrices finds to full accuracy. The covariance matrix, whose condition is the
square of the table's, is never formed.

Vectors have whole-number components, so sums are exact. A vector is centred as n times
itself minus the sum of all, which no rounding touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.llm.common import without, written
from tweetlab.llm.singular_values import right_singular
from tweetlab.session import ship_package

_BLOCK_ROWS = 4_096
#: Triangular factors that one task reduces to one.
_FAN_IN = 32
_LONG = 1 << 63


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors like those fitted on.

    ``n`` distinct vectors with the sums ``totals`` were fitted on. Column i of ``directions``
    is a unit vector along which they have the variance ``variances[i]``, falling; a direction
    without any spread is left out. ``explained`` holds the shares of the whole variance, and
    ``identity_error`` the largest absolute entry of the whitened vectors' covariance minus
    the identity.
    """

    n: int
    totals: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def _matrices(batches: Iterator[pa.RecordBatch], at: int = 0) -> Iterator[np.ndarray]:
    """Blocks of the vectors in column ``at``, which have one length."""
    for batch in batches:
        for first in range(0, batch.num_rows, _BLOCK_ROWS):
            lists = batch.column(at).slice(first, _BLOCK_ROWS)
            yield lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _centred(x: np.ndarray, n: int, totals: list[int]) -> np.ndarray:
    """``n * x - totals``, exact; in whole numbers of any size where 64 bits are too few."""
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    kind = np.int64 if n * largest + max(map(abs, totals), default=0) < _LONG else object
    return x.astype(kind) * n - np.array(totals, kind)


def _totals(fit: DataFrame, vector: str, size: int) -> tuple[int, list[int]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(size, object), 0
        for x in _matrices(batches):
            n += len(x)
            total += x.astype(object if np.abs(x.astype(float)).max(initial=0) * len(x) >= _LONG / 2 else np.int64).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, size)), pa.array([str(v) for v in (n, *total)])],
                                         names=["at", "total"])

    sums = (fit.select(vector).mapInArrow(add, "at long, total string").groupBy("at")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("at").collect())
    n, *totals = (int(r.total) for r in sums)
    return n, totals


def _triangle(fit: DataFrame, vector: str, n: int, totals: list[int]) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    size = len(totals)

    def row(factor: np.ndarray, block: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([factor.ravel()])], names=["block", "factor"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for x in _matrices(batches):
            factor = np.linalg.qr(np.vstack([factor, _centred(x, n, totals).astype(float)]), mode="r")
        if len(factor):
            yield row(np.pad(factor, ((0, size - len(factor)), (0, 0))), TaskContext.get().partitionId())

    def combine(table: pa.Table) -> pa.Table:
        factor = np.linalg.qr(np.vstack([x.reshape(-1, size) for x in _matrices(table.to_batches(), 1)]), mode="r")
        return pa.Table.from_batches([row(factor, table.column("block")[0].as_py() // _FAN_IN)])

    kind = "block long, factor array<double>"
    factors = written(fit.select(vector).mapInArrow(reduce, kind), "factors")
    while factors.count() > 1:
        factors = written(factors.groupBy(F.floor(F.col("block") / _FAN_IN)).applyInArrow(combine, kind), "factors")
    return np.reshape(factors.first()["factor"], (size, size))


def _distinct(vectors: DataFrame, vector: str) -> DataFrame:
    """Each vector once; those of another than the commonest length are left out."""
    usable = vectors.filter((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
    return written(usable.select(F.col(vector).cast("array<bigint>").alias("vector")).distinct(), "distinct-vectors")


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 4) -> Whitening:
    """Fit on each distinct vector once, so copies do not bend the directions.

    ``vector`` holds ``array<bigint>``. Null and empty vectors, ones with a null component and
    ones of another than the commonest length (the greater of two) take no part. With fewer than two distinct
    vectors there is no direction.
    """
    ship_package(vectors.sparkSession)
    fit = _distinct(vectors, vector)
    length = fit.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    fit = fit.filter(F.size("vector") == length["size"])
    n, totals = _totals(fit, "vector", length["size"])
    values, directions = right_singular(_triangle(fit, "vector", n, totals) / n, min(components, len(totals)))
    spread = values[:directions.shape[1]] > len(totals) * np.finfo(float).eps * values[0]
    variances = values * values / n
    found = Whitening(n, totals, directions[:, spread], variances[:len(spread)][spread],
                      variances[:len(spread)][spread] / (variances.sum() or 1.0))
    return Whitening(**{**vars(found), "identity_error": _identity_error(fit, found)})


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    k = len(model.variances)
    if not k:
        return 0.0
    w = [F.get("whitened", F.lit(i)) for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = whiten(fit, model).agg(*(F.avg(x) for x in w), *(F.avg(w[i] * w[j]) for i, j in pairs)).first()
    return max(abs(both - found[i] * found[j] - (i == j)) for (i, j), both in zip(pairs, found[k:], strict=True))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, their components along the model's directions, each of variance 1.

    Also adds ``deviation``, the exact squared distance from the mean times the square of the
    number of vectors fitted on; null where it exceeds 64 bits. A row whose vector could not
    take part in the fit has null for both. Repeated rows get a result each. Input columns
    named like a result column are replaced. No shuffle.
    """
    ship_package(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    kept = without(vectors, added.names)
    x = F.col(f"`{vector}`").cast("array<bigint>")
    usable = (F.size(x) == len(model.totals)) & ~F.exists(x, lambda c: c.isNull()) & F.lit(model.n > 0)
    rows = vectors.select(*(F.col(f"`{c}`") for c in kept), F.when(usable, x).alias("_whole"))
    schema = T.StructType([*rows.schema.fields[:-1], *added.fields])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        onto = m.directions / (m.n * np.sqrt(m.variances)) if m.n else m.directions
        for whole in batches:
            for first in range(0, whole.num_rows, _BLOCK_ROWS):
                batch = whole.slice(first, _BLOCK_ROWS)
                has = batch.column(len(kept)).is_valid().to_numpy(zero_copy_only=False)
                white, far = [None] * len(has), [None] * len(has)
                if has.any():
                    one = batch.filter(pa.array(has))
                    c = _centred(next(_matrices([one], len(kept))), m.n, m.totals)
                    exact = c if float(np.abs(c.astype(float)).max()) ** 2 * c.shape[1] < _LONG / 2 else c.astype(object)
                    squares = (exact * exact).sum(1).tolist()
                    for i, w, d in zip(np.flatnonzero(has), c.astype(float) @ onto, squares, strict=True):
                        white[i], far[i] = w, d if d < _LONG else None
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i) for i in range(len(kept))), pa.array(white, pa.list_(pa.float64())),
                     pa.array(far, pa.int64())], names=schema.names)

    return rows.mapInArrow(project, schema)
