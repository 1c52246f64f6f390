"""A bag-of-words sentiment classifier trained and applied with Spark MLlib.

Texts are tokenised with the library's white-space tokenizer, counted against a
fixed vocabulary (``CountVectorizerModel.from_vocabulary``, so the feature space is
the saved vocabulary rather than one re-learnt from the data), and fed to a
multinomial logistic regression. Training and scoring run on the executors; the
driver only holds the vocabulary (bounded by its configured size) and the weights.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlab.functions.labels import CLASSES, argmax, decode_label, encode_label
from tweetlab.functions.text import tokenize
from tweetlab.operators.vocab import PAD, UNK

log = logging.getLogger(__name__)

# L1 strengths tried; most tokens carry no sentiment, so a sparse model generalises best.
REG_PARAMS = (0.005, 0.01, 0.02)


@dataclass
class FittedClassifier:
    model: PipelineModel
    classes: tuple[str, ...]
    validation_accuracy: float | None = None
    reg_param: float | None = None


def with_tokens(df: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    return df.withColumn("_tokens", tokenize(text_col, lowercase=True))


def vocabulary_tokens(vocab: DataFrame) -> list[str]:
    """Vocabulary tokens in id order, without the reserved padding and unknown tokens."""
    rows = vocab.filter(~F.col("token").isin(PAD, UNK)).orderBy("token_id").select("token").collect()
    return [r.token for r in rows]


def _accuracy(scored: DataFrame) -> float | None:
    r = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return r.a


def train_classifier(train: DataFrame, validation: DataFrame | None, vocab: DataFrame,
                     classes: Sequence[str] = CLASSES, label_col: str = "sentiment_label",
                     reg_params: Sequence[float] = REG_PARAMS, max_iter: int = 50,
                     tol: float = 1e-4) -> FittedClassifier:
    """Fit an L1-regularised model per strength and keep the best on validation.

    The candidate fits are submitted from parallel threads, so their Spark jobs share
    the cluster instead of running one after another. Rows whose label is not a
    class name are skipped (their id is -1).
    """
    cv = CountVectorizerModel.from_vocabulary(vocabulary_tokens(vocab), inputCol="_tokens",
                                              outputCol="features", binary=True)

    def prepared(df: DataFrame) -> DataFrame:
        encoded = with_tokens(df).withColumn("label", encode_label(label_col, classes).cast("double"))
        return cv.transform(encoded.filter(F.col("label") >= 0))

    train_x = prepared(train).select("features", "label").cache()
    val_x = prepared(validation).select("features", "label").cache() if validation is not None else None

    def fit(reg: float) -> FittedClassifier:
        lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=1.0,
                                maxIter=max_iter, tol=tol, featuresCol="features", labelCol="label")
        fitted = lr.fit(train_x)
        acc = _accuracy(fitted.transform(val_x)) if val_x is not None else None
        log.info("regParam %s: validation accuracy %s", reg, acc)
        return FittedClassifier(PipelineModel(stages=[cv, fitted]), tuple(classes), acc, reg)

    candidates = list(reg_params) if val_x is not None else list(reg_params)[:1]
    try:
        with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
            fits = list(pool.map(fit, candidates))
    finally:
        train_x.unpersist()
        if val_x is not None:
            val_x.unpersist()
    best = fits[0]
    for f in fits[1:]:
        if (f.validation_accuracy or -1) > (best.validation_accuracy or -1):
            best = f
    return best


def predict(df: DataFrame, fitted: FittedClassifier | PipelineModel,
            classes: Sequence[str] = CLASSES, keep: Sequence[str] = ("id_str",)) -> DataFrame:
    """``keep..., scores, predicted_label_id, predicted_label`` for every row.

    Scores are the class probabilities in class order; the prediction is their
    argmax (lowest index on ties), so equal texts always score equally.
    """
    model = fitted.model if isinstance(fitted, FittedClassifier) else fitted
    scored = model.transform(with_tokens(df))
    scores = vector_to_array("probability").cast("array<double>")
    out = scored.select(*keep, scores.alias("scores"))
    return out.select(*keep, "scores", argmax("scores").alias("predicted_label_id"),
                      decode_label(argmax("scores"), classes).alias("predicted_label"))


def save_model(fitted: FittedClassifier | PipelineModel, path: str) -> None:
    model = fitted.model if isinstance(fitted, FittedClassifier) else fitted
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
