"""Conversations: tweets joined by chains of replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlab.functions.labels import CLASSES
from tweetlab.operators.components import components
from tweetlab.operators.labels import label_upsert
from tweetlab.session import materialised


def reply_threads(tweets: DataFrame, labels: DataFrame) -> DataFrame:
    """Size, authors and mood of every thread with at least two collected tweets.

    A thread is all tweets that replies join, in either direction and over any distance; it is
    named by its smallest ``id_str``. A tweet that was never collected still joins its replies but
    counts nowhere. ``net_sentiment`` is (positive - negative) / labelled, null without a label.
    """
    last = tweets.groupBy("id_str").agg(F.max(F.struct(
        "collected_at", F.col("in_reply_to_status_id_str").alias("parent"), F.col("user.id_str").alias("author"))).alias("row"))
    last = materialised(last.select("id_str", "row.parent", "row.author"), "replies")
    threads = components(last.filter("parent IS NOT NULL").select(F.col("id_str").alias("a"), F.col("parent").alias("b")))
    placed = (last.join(threads.withColumnRenamed("node", "id_str"), "id_str")
              .join(label_upsert(labels).select("id_str", "sentiment_label"), "id_str", "left"))
    by_class = [F.count_if(F.col("sentiment_label") == c).alias(c.lower()) for c in CLASSES]
    counted = placed.groupBy("component").agg(
        F.min("id_str").alias("thread_id"), F.count(F.lit(1)).alias("tweets"), F.count_distinct("author").alias("authors"),
        *by_class).filter("tweets > 1").drop("component")
    labelled = F.col("negative") + F.col("neutral") + F.col("positive")
    return counted.withColumn("net_sentiment", F.try_divide(F.col("positive") - F.col("negative"), labelled))
