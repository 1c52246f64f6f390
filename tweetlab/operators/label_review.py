"""Finding saved labels that are probably wrong."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlab.functions.hashing import seeded_hash
from tweetlab.functions.labels import encode_label
from tweetlab.operators import epochs
from tweetlab.operators.ranking import with_row_index
from tweetlab.session import materialised

#: Scores are cut to so many places: beyond them they depend on the order in which tasks were summed.
PLACES = 9


def review_labels(labelled: DataFrame, folds: int = 5, steps: int = 10) -> DataFrame:
    """``labelled`` with class ``scores``, the saved label's ``label_score`` and ``review_rank``, the least likely first.

    The texts are dealt into ``folds``, equal ones together, and each fold is scored by a classifier
    trained on the others. So no score depends on the label that it judges, nor on that of
    a copy of the text. A text without any other to learn from gets equal scores.
    """
    fold = F.pmod(seeded_hash("cleaned_text"), F.lit(folds)).cast("int")
    rows = materialised(labelled.select("id_str", "cleaned_text", "sentiment_label", fold.alias("fold")), "folds")
    encoded = rows.select("fold", epochs.word_features().alias("features"), encode_label("sentiment_label").alias("label_id")) \
        .filter("label_id >= 0").persist()

    def trained(k: int) -> epochs.EpochModel:
        model, others = epochs.EpochModel.new(), encoded.filter(F.col("fold") != k)
        for _ in range(steps):
            model = epochs.train_epoch(others, model)
        return model

    with ThreadPoolExecutor(folds) as pool:
        models = list(pool.map(trained, range(folds)))
    encoded.unpersist()
    keep = ("id_str", "cleaned_text", "sentiment_label")
    every = reduce(DataFrame.union, (epochs.predict(rows.filter(F.col("fold") == k), m, keep=keep) for k, m in enumerate(models)))
    scores = F.transform("scores", lambda s: F.round(s, PLACES))
    every = every.select(*keep, scores.alias("scores"))
    judged = every.withColumn("label_score", F.get("scores", encode_label("sentiment_label")))
    return with_row_index(judged, ["label_score", "id_str"], "review_rank").withColumn("review_rank", F.col("review_rank") + 1)
