"""Labelling queries over stored model answers (``label_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetlab.operators import labelling as lbl
from tweetlab.sources.tables import read_table


def parse_label_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per tweet of every stored call, with every failure classified."""
    return lbl.parse_label_responses(read_table(spark, data_dir, "label_responses"))


def labelling_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelling batch: calls made, last attempt, its outcome and batch size."""
    responses = read_table(spark, data_dir, "label_responses")
    return lbl.retry_summary(lbl.parse_label_responses(responses), responses)
