"""Training-history operators: restart merge, long form and best checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetlab.functions.text import trim_ws

MEASURES = ("train_loss", "evaluation_loss", "evaluation_accuracy", "evaluation_f1", "epoch_duration_s")
# Long-form series names and the history column each one reads.
LONG_SERIES = (("train_loss", "train_loss"), ("eval_loss", "evaluation_loss"),
               ("eval_accuracy", "evaluation_accuracy"))


def numeric_epoch(col: str = "epoch"):
    """The epoch as an integer when its trimmed text is only ASCII digits, else null."""
    t = trim_ws(F.col(col).cast("string"))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def restart_merge(history: DataFrame, extra: tuple[str, ...] = ("checkpoint_dir_name",)) -> DataFrame:
    """One report per trial and numeric epoch: the one with the greatest training_iteration.

    A trial restarted from a checkpoint reports some epochs again; the later report
    wins. ``max`` over a struct led by the iteration picks it in one aggregation.
    """
    rows = history.withColumn("_epoch", numeric_epoch()).filter(F.col("_epoch").isNotNull())
    latest = F.max(F.struct("training_iteration", *MEASURES, *extra)).alias("_r")
    merged = rows.groupBy("trial_id", F.col("_epoch").alias("epoch")).agg(latest)
    return merged.select("trial_id", "epoch", "_r.training_iteration",
                         *[f"_r.{m}" for m in MEASURES], *[f"_r.{e}" for e in extra])


def history_long(merged: DataFrame) -> DataFrame:
    """``trial_id, epoch, metric, value`` for the three plotted series; nulls dropped."""
    series = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                       for name, col in LONG_SERIES])
    return (merged.select("trial_id", "epoch", F.inline(series))
            .filter(F.col("value").isNotNull()))


def best_epochs(merged: DataFrame, k: int = 2) -> DataFrame:
    """Per trial, the ``k`` epochs with the lowest validation loss (ties by epoch)."""
    w = Window.partitionBy("trial_id").orderBy(F.asc("evaluation_loss"), F.asc("epoch"))
    ranked = (merged.filter(F.col("evaluation_loss").isNotNull())
              .withColumn("rank", F.row_number().over(w).cast("int")))
    return ranked.filter(F.col("rank") <= k).select(
        "trial_id", "rank", "epoch", "evaluation_loss", "checkpoint_dir_name")
