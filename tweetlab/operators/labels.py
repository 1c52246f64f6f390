"""Labelled-row operators: error separation, distributions and the current-label merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlab.functions.labels import CLASSES, is_error_label, normalize_label

LABEL_COLUMNS = ("id_str", "sentiment_label", "labeled_at", "run_id")


def split_label_errors(df: DataFrame, label_col: str = "sentiment_label") -> DataFrame:
    """Rows with a label, flagged ``failed`` when the label is an error string."""
    return (df.filter(F.col(label_col).isNotNull())
            .select("id_str", label_col, is_error_label(label_col).alias("failed")))


def label_distribution(df: DataFrame, label_col: str = "sentiment_label") -> DataFrame:
    """Rows per stored label value among non-null, non-error labels."""
    ok = df.filter(F.col(label_col).isNotNull() & ~is_error_label(label_col))
    return ok.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


def error_distribution(df: DataFrame, label_col: str = "sentiment_label") -> DataFrame:
    """Rows per error string."""
    errors = df.filter(is_error_label(label_col))
    return errors.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


def usable_labels(labels: DataFrame) -> DataFrame:
    """Non-error labels, normalised: ``id_str, sentiment_label, labeled_at, run_id``."""
    ok = labels.filter(F.col("sentiment_label").isNotNull() & ~is_error_label("sentiment_label"))
    return ok.select("id_str", normalize_label("sentiment_label", CLASSES).alias("sentiment_label"),
                     "labeled_at", "run_id")


def latest_labels(rows: DataFrame) -> DataFrame:
    """One row per ``id_str``: greatest ``labeled_at``, then ``run_id``, then label.

    ``max`` over a struct compares its fields in order, which is exactly the tie
    rule, and it is associative: merging batches one by one gives the same table as
    merging everything at once. Partial aggregation keeps hot ids cheap.
    """
    best = F.max(F.struct("labeled_at", "run_id", "sentiment_label")).alias("_best")
    return rows.groupBy("id_str").agg(best).select(
        "id_str", "_best.sentiment_label", "_best.labeled_at", "_best.run_id")


def label_upsert(labels: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge a labelling run into the current label table (or build it from nothing)."""
    updates = usable_labels(labels)
    if current is not None:
        updates = current.select(*LABEL_COLUMNS).unionByName(updates)
    return latest_labels(updates)


def run_agreement(labels: DataFrame) -> DataFrame:
    """``run_a, run_b, tweets, agreement, kappa`` of every two runs that labelled a tweet in common.

    Each run counts with its latest usable label of a tweet. ``kappa`` is the agreement
    beyond what the runs' class shares alone would give, null when both gave one and the
    same class throughout. A tweet pairs only the few runs that labelled it.
    """
    latest = (usable_labels(labels).groupBy("run_id", "id_str")
              .agg(F.max(F.struct("labeled_at", "sentiment_label"))["sentiment_label"].alias("label")))
    a = latest.select("id_str", F.col("run_id").alias("run_a"), F.col("label").alias("label_a"))
    b = latest.select("id_str", F.col("run_id").alias("run_b"), F.col("label").alias("label_b"))
    share = lambda side, c: F.avg((F.col(side) == c).cast("double"))
    by_chance = sum((share("label_a", c) * share("label_b", c) for c in CLASSES), F.lit(0.0))
    pairs = (a.join(b, "id_str").filter("run_a < run_b").groupBy("run_a", "run_b")
             .agg(F.count(F.lit(1)).alias("tweets"), F.avg((F.col("label_a") == F.col("label_b")).cast("double"))
                  .alias("agreement"), by_chance.alias("_chance")))
    kappa = F.when(F.col("_chance") < 1, (F.col("agreement") - F.col("_chance")) / (1 - F.col("_chance")))
    return pairs.select("run_a", "run_b", "tweets", "agreement", kappa.alias("kappa"))
