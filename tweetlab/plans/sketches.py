"""Approximate summaries: distinct terms, heavy-hitter hashtags, text-length quantiles.

These use Spark's mergeable sketches (HyperLogLog++ and the quantile summary), which
are built per partition and merged, so their state stays small however large a
group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.operators import entities as ent
from tweetlab.plans.entities import tweets_with_entities
from tweetlab.session import work_root

DISTINCT_RSD = 0.01


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lower-cased hashtags and URLs per language (1% standard error)."""
    tweets = tweets_with_entities(spark, data_dir, "lang")
    terms = ent.explode_entities(tweets, keep=("lang",)).select("lang", "kind", F.lower("term").alias("t"))
    return terms.groupBy("lang", "kind").agg(
        F.approx_count_distinct("t", DISTINCT_RSD).cast("double").alias("approx_distinct"))


def heavy_hitters(terms: DataFrame, share: float = 0.01) -> DataFrame:
    """Terms with at least ``share`` of all occurrences, with their counts.

    The per-term count is an ordinary partial-then-final aggregation, so it is exact
    and the shuffle carries at most one row per distinct term per partition. The
    counts are checkpointed once; the total is summed from them, not rescanned.
    """
    work_root(terms.sparkSession)
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.filter(F.col("n") >= F.lit(total * share))
            .select("term", F.col("n").cast("double").alias("approx_count")))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that make up at least one percent of all hashtag occurrences."""
    tweets = tweets_with_entities(spark, data_dir)
    tags = tweets.select(F.explode(F.transform("hashtags", F.lower)).alias("term"))
    return heavy_hitters(tags)
