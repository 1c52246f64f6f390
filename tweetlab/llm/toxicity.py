"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few texts are labelled, and a text without a toxic label may still be toxic. The classifier
therefore never sees a negative example: it minimises the non-negative positive-unlabelled
risk. The known share of toxic texts corrects the loss of the unlabelled sample for the
toxic texts hidden in it, and that corrected part may not fall below zero, which would mean
that single examples are being learned by heart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts, words_of
from tweetlab.session import ship_package

_BUCKETS = 1 << 18
_PREFIXES = (4, 5, 6)
_CACHED_WORDS = 200_000


@dataclass(frozen=True)
class Fit:
    """Bounds and settings of the fit.

    About ``positives`` confirmed toxic texts and ``unlabelled`` other texts are drawn by a
    hash of their key, so the fit costs the same on any corpus. A feature takes part when
    it is surprisingly common in toxic texts (``surprise``, in nats over a Poisson count)
    and texts with it are toxic with a chance of at least ``precision``.
    """

    positives: int = 2_500
    unlabelled: int = 6_000
    surprise: float = 8.0
    precision: float = 0.7
    max_features: int = 4_000
    steps: int = 300
    tolerance: float = 0.05
    rate: float = 0.5
    shrink: float = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature bucket, the intercept, and the assumed share of toxic texts."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its first bytes, so that forms of one stem share evidence."""
    return [zlib.crc32(word + b"$") % _BUCKETS,
            *(zlib.crc32(word[:n]) % _BUCKETS for n in _PREFIXES if len(word) >= n)]


def _lower(text: bytes | None) -> bytes | None:
    return text if text is None or text.isascii() else text.decode().lower().encode()


def text_features(text: bytes | None) -> list[int]:
    """Distinct feature buckets of a text, sorted."""
    return sorted({f for w in set(words_of(_lower(text))) for f in word_features(w)})


def _screen(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, fit: Fit) -> np.ndarray:
    """Buckets that mark toxic texts, judged by the number of texts that have them."""
    toxic, other = (np.bincount(np.concatenate(x), minlength=_BUCKETS) for x in (positive, unlabelled))
    expected = len(positive) * (other + 1) / len(unlabelled)
    surprise = toxic * np.log(np.maximum(toxic, 1) / expected) - (toxic - expected)
    good = (toxic > expected) & (surprise >= fit.surprise) & (prior * toxic / expected >= fit.precision)
    kept = np.flatnonzero(good)
    return np.sort(kept[np.argsort(-surprise[kept], kind="stable")[:fit.max_features]])


def fit_weights(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                fit: Fit) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets, weights and intercept that minimise the non-negative positive-unlabelled risk.

    Weights are never negative, so a toxic word counts the same in a long text as in a
    short one.
    """
    kept = _screen(positive, unlabelled, prior, fit)

    def matrix(texts):
        out = np.zeros((len(texts), len(kept)), np.float32)
        for i, features in enumerate(texts):
            out[i, np.searchsorted(kept, np.intersect1d(features, kept, assume_unique=True))] = 1
        return out

    p, u = matrix(positive), matrix(unlabelled)
    w, w_scale = np.zeros(len(kept), np.float32), np.full(len(kept), 1e-8, np.float32)
    b, b_scale = np.log(prior / (1 - prior)), 1e-8
    for _ in range(fit.steps):
        p_margin, u_margin = p @ w + b, u @ w + b
        p_toxic, u_toxic = np.exp(-np.logaddexp(0, -p_margin)), np.exp(-np.logaddexp(0, -u_margin))
        negative = np.logaddexp(0, u_margin).mean() - prior * np.logaddexp(0, p_margin).mean()
        if negative >= -fit.tolerance:
            p_step, u_step = np.full(len(p), -prior / len(p)), u_toxic / len(u)
        else:
            p_step, u_step = prior * p_toxic / len(p), -u_toxic / len(u)
        grad = p_step.astype(np.float32) @ p + u_step.astype(np.float32) @ u + fit.shrink * w
        w_scale += grad * grad
        w = np.maximum(w - fit.rate * grad / np.sqrt(w_scale), 0).astype(np.float32)
        b_grad = p_step.sum() + u_step.sum()
        b_scale += b_grad * b_grad
        b -= fit.rate * b_grad / np.sqrt(b_scale)
    return kept, w.astype(float), float(b)


def drawn(key: Column, wanted: int, among: int) -> Column:
    """Whether a key is among about ``wanted`` of ``among``, by all 64 bits of its hash."""
    if wanted >= among:
        return F.lit(True)
    return F.xxhash64(key.cast("string")) < F.lit((wanted << 64) // among - (1 << 63))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, text: str = "text",
                 key: str = "doc_id", toxic: str = "toxic", fit: Fit = Fit()) -> ToxicityModel:
    """Train on a bounded sample of ``docs``, in one task.

    ``labels`` marks some keys toxic (1) or not (0); only the confirmed toxic texts are
    examples, and the two counts together give the share of toxic texts. ``learn_from``, a
    condition on the key column, withholds rows of both tables. Labels that are null, or
    that contradict a toxic label of the same key, are ignored. Without any toxic text the
    model scores everything 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    allowed = F.lit(True) if learn_from is None else learn_from
    known = (labels.filter(allowed & F.col(toxic).isNotNull() & F.col(key).isNotNull())
             .groupBy(key).agg(F.max(toxic).alias("_toxic")))
    n_known, n_toxic = known.agg(F.count(F.lit(1)), F.count_if(F.col("_toxic") == 1)).first()
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf, 0.0)
    if not n_toxic:
        return nothing
    prior = min(max(n_toxic / n_known, 1e-4), 0.9)
    n_docs = docs.count()
    confirmed = known.filter((F.col("_toxic") == 1) & drawn(F.col(key), fit.positives, n_toxic)) \
                     .select(F.col(key).alias("_key"))
    rows = docs.filter(allowed).select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    sample = (rows.join(F.broadcast(confirmed), F.col("_id") == F.col("_key"), "left")
              .select("_text", F.col("_key").isNotNull().alias("positive"),
                      drawn(F.concat(F.lit("u"), F.coalesce(F.col("_id").cast("string"), F.lit(""))),
                            fit.unlabelled, n_docs).alias("unlabelled"))
              .filter("positive or unlabelled"))
    features = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType()))])
    sample = map_texts(sample, "_text", features, lambda: lambda texts: ([text_features(t) for t in texts],))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positive, unlabelled = [], []
        for batch in batches:
            for is_positive, is_unlabelled, row in zip(*(batch.column(i).to_pylist() for i in (0, 1)),
                                                       batch.column(2), strict=True):
                found = row.values.to_numpy(zero_copy_only=False)
                positive += [found] * is_positive
                unlabelled += [found] * is_unlabelled
        if positive:
            if not unlabelled:
                raise ValueError("no unlabelled text was drawn")
            by_content = lambda f: (len(f), f.tobytes())
            at, w, b = fit_weights(sorted(positive, key=by_content), sorted(unlabelled, key=by_content), prior, fit)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at]), pa.array(np.r_[b, w])],
                                             names=["bucket", "weight"])

    model = (sample.select("positive", "unlabelled", "features").repartition(1)
             .mapInArrow(train, "bucket long, weight double").toPandas().sort_values("bucket"))
    if not len(model):
        return nothing
    buckets, weights = model["bucket"].to_numpy(), model["weight"].to_numpy()
    return ToxicityModel(buckets[1:], weights[1:], float(weights[0]), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic, and ``predicted``, 1 from ``threshold`` on.

    Every whole text is scored; null and empty texts get the score of a text without words.
    Equal texts get equal scores. Input columns named like a result column are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def start():
        m = shared.value
        weight = dict(zip(m.buckets.tolist(), m.weights.tolist(), strict=True))
        cache: dict[bytes, tuple[int, ...]] = {}

        def of_word(word):
            if len(cache) >= _CACHED_WORDS:
                cache.clear()
            cache[word] = known = tuple(f for f in word_features(word) if f in weight)
            return known

        def margin(text):
            known = {f for w in set(words_of(_lower(text))) for f in (cache[w] if w in cache else of_word(w))}
            return m.intercept + fsum(weight[f] for f in known)

        def apply(texts):
            margins = np.array([margin(t) for t in texts])
            scores = np.exp(-np.logaddexp(0, -margins))
            return scores, (scores >= threshold).astype(np.int32)

        return apply

    return map_texts(docs, text, added, start)
