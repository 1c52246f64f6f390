"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed character n-grams. Document frequencies are counted
over all texts that may be learned from. The weights are fitted on a bounded sample with the
follow-the-regularised-leader update, whose L1 part keeps most weights at zero and whose L2
part bounds the rest, and a temperature fitted on texts that were left out makes the scores
honest chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.llm.common import map_texts
from tweetlab.session import ship_package

UNKNOWN = "und"
_BUCKETS = 1 << 15
_MIX = np.array([2654435761, 2246822519, 3266489917], np.uint32)
_SHIFT = np.uint32(17)
_SHARES = 1 << 20


@dataclass(frozen=True)
class Fit:
    """``per_language`` bounds the texts of each language that the weights are fitted on."""

    per_language: int = 1_500
    passes: int = 2
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the two- and three-character runs of a lower-cased text."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    pairs = c[:-1] * _MIX[0] + c[1:] * _MIX[1]
    counts = np.bincount(pairs >> _SHIFT, minlength=_BUCKETS)
    if len(c) > 2:
        counts += np.bincount((pairs[:-1] ^ c[2:] * _MIX[2]) * _MIX[0] >> _SHIFT, minlength=_BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at]


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, n = ngram_counts(text)
    x = (1 + np.log(n)) * idf[at]
    return at, x / (np.sqrt(x @ x) or 1.0)


def _chances(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, classes: int,
             fit: Fit) -> tuple[np.ndarray, np.ndarray]:
    """Weights (bucket by class) and intercepts after ``passes`` over the vectors in order."""
    z, n = np.zeros((_BUCKETS, classes)), np.zeros((_BUCKETS, classes))
    bias, bias_n = np.zeros(classes), np.zeros(classes)

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - fit.l1, 0)
        return -shrunk / ((fit.beta + np.sqrt(n)) / fit.alpha + fit.l2)

    for _ in range(fit.passes):
        for (at, x), target in zip(vectors, targets, strict=True):
            w, n_at = weights(z[at], n[at]), n[at]
            error = _chances(x @ w + bias)
            error[target] -= 1
            grad = x[:, None] * error
            after = n_at + grad * grad
            z[at] += grad - (np.sqrt(after) - np.sqrt(n_at)) / fit.alpha * w
            n[at] = after
            bias_n += error * error
            bias -= 0.1 * error / np.sqrt(1 + bias_n)
    return weights(z, n), bias


def fit_temperature(margins: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the margins with the smallest log loss, by golden section on its logarithm."""
    def loss(log_t):
        p = _chances(margins / np.exp(log_t))
        return -np.log(np.maximum(p[np.arange(len(targets)), targets], 1e-300)).mean()

    low, high, g = np.log(0.02), np.log(20.0), (np.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - g * (high - low), low + g * (high - low)
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def _document_frequencies(texts: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs; every task sends one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(_BUCKETS + 1, np.int64), 0
        for batch in batches:
            for t in batch.column(0).to_pylist():
                total[ngram_counts(t)[0]] += 1
                rows += 1
        total[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS + 1)), pa.array(total)], names=["bucket", "n"])

    found = (texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
             .toPandas().set_index("bucket")["n"].reindex(range(_BUCKETS + 1), fill_value=0).to_numpy())
    return found[:-1], int(found[-1])


def fit_language_model(docs: DataFrame, learn_from: Column | None = None, text: str = "text", lang: str = "lang",
                       key: str = "doc_id", fit: Fit = Fit()) -> LanguageModel:
    """Learn the languages named in ``lang`` from rows where it and the text are not null.

    ``learn_from``, a condition on the key, withholds rows. A hash of the key draws about
    ``fit.per_language`` texts of each language for the weights, a fifth of them for the
    temperature. Without any usable row the model knows no language.
    """
    ship_package(docs.sparkSession)
    rows = docs.filter(F.lit(True) if learn_from is None else learn_from)
    rows = rows.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(_BUCKETS), np.zeros((_BUCKETS, 0)), np.zeros(0), 1.0)
    frequencies, n = _document_frequencies(rows, text)
    idf = np.log((1 + n) / (1 + frequencies)) + 0.1
    languages = sorted(sizes)
    shares = F.create_map(*(F.lit(x) for s in sizes for x in (s, min(1.0, fit.per_language / sizes[s]))))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("language")), F.lit(_SHARES))
    sample = rows.filter(draw < shares[F.col(lang)] * _SHARES) \
                 .select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [_vector(t, shared.value) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), pa.array([a for a, _ in found], pa.list_(pa.int64())),
                 pa.array([x for _, x in found], pa.list_(pa.float64()))], names=["lang", "draw", "at", "x"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for b in batches:
            for name, drawn, at, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), b.column(3),
                                          strict=True):
                found.append((drawn, languages.index(name), at.values.to_numpy(), x.values.to_numpy()))
        if not found:
            return
        found.sort(key=lambda f: (f[0] * 2654435761 % 1000003, f[0], f[1], len(f[2])))
        held = [f for i, f in enumerate(found) if i % 5 == 0]
        learned = [f for i, f in enumerate(found) if i % 5] or held
        w, bias = fit_ftrl([f[2:] for f in learned], np.array([f[1] for f in learned]), len(languages), fit)
        margins = np.stack([x @ w[at] + bias for _, _, at, x in held])
        temperature = fit_temperature(margins, np.array([f[1] for f in held]))
        at = np.flatnonzero(w.any(1))
        rows = np.concatenate([[bias, np.full(len(languages), temperature)], w[at]])
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, at]), pa.array(list(rows), pa.list_(pa.float64()))],
                                         names=["bucket", "weights"])

    found = (sample.mapInArrow(vectors, "lang string, draw long, at array<long>, x array<double>").repartition(1)
             .mapInArrow(train, "bucket long, weights array<double>").toPandas().sort_values("bucket"))
    weights = np.zeros((_BUCKETS, len(languages)))
    if not len(found):
        return LanguageModel(languages, idf, weights, np.zeros(len(languages)), 1.0)
    rows = np.stack(found["weights"].to_list())
    weights[found["bucket"].to_numpy()[2:]] = rows[2:]
    return LanguageModel(languages, idf, weights, rows[0], float(rows[1, 0]))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated chance of that language.

    Every whole text is read. A null text, or one without a letter, is ``und`` with score 0,
    as is every text under a model that knows no language. Input columns named like a result
    column are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def start():
        m = shared.value

        def one(data):
            text = data.decode() if data else ""
            if not m.languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            at, x = _vector(text, m.idf)
            p = _chances((x @ m.weights[at] + m.intercepts) / m.temperature)
            best = int(p.argmax())
            return m.languages[best], float(p[best])

        return lambda texts: tuple(zip(*map(one, texts), strict=True)) if texts else ([], [])

    return map_texts(docs, text, added, start)
