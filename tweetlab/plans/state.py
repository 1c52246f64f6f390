"""Current-state tables: tweet snapshots and current labels, merged bucket by bucket.

The ``*_SQL`` constants state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetlab.operators import labels as lab
from tweetlab.operators import snapshots
from tweetlab.session import state_dir
from tweetlab.sources import versioned
from tweetlab.sources.tables import read_table


def upsert_tweets(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Merge re-collected tweets into the snapshot table at ``root``."""
    return versioned.merge_into(root, updates, versioned.posting_day(), snapshots.tweet_snapshot_upsert)


def upsert_labels(spark: SparkSession, root: str, labels: DataFrame) -> DataFrame:
    """Merge a labelling run into the current-label table at ``root``; errors stay out."""
    return versioned.merge_into(root, labels, versioned.posting_day(), lab.label_upsert)


def label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current label per tweet, merged into the labelled table: errors stay out, the latest wins."""
    return upsert_labels(spark, state_dir(spark, "labels"), read_table(spark, data_dir, "sentiment_labels")) \
        .select(*lab.LABEL_COLUMNS)


def tweet_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tweet id with its latest collection and the number of versions seen."""
    root = state_dir(spark, "tweet-snapshots")
    return upsert_tweets(spark, root, read_table(spark, data_dir, "raw_tweets"))


TWEET_SNAPSHOT_UPSERT_SQL = """
WITH v AS (SELECT id_str, collected_at, any_value(full_text) AS full_text,
                  any_value(retweet_count) AS retweet_count, any_value(favorite_count) AS favorite_count
           FROM raw_tweets GROUP BY id_str, collected_at),
r AS (SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY collected_at DESC) AS rn,
             count(*) OVER (PARTITION BY id_str) AS versions FROM v)
SELECT id_str, collected_at, full_text, retweet_count, favorite_count, CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1"""
