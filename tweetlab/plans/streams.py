"""Streaming queries run to completion over the tables of a data folder.

Each query streams one table (new files under the folder would arrive in later
micro-batches), processes everything available, stops, and returns the current
result table that the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetlab.session import new_work_dir
from tweetlab.streaming import jobs
from tweetlab.streaming.sources import stream_table


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity counts kept current while tweet lines land; bad lines go to a side table."""
    out = new_work_dir(spark, "stream-entity-counts")
    _run(jobs.start_entity_counts(stream_table(spark, data_dir, "tweet_lines"), out))
    return jobs.current_entity_counts(spark, out)


def streaming_tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing tweet lines ingested continuously, bad lines quarantined as they arrive."""
    out = new_work_dir(spark, "stream-tweet-ingest")
    _run(jobs.start_tweet_ingest(stream_table(spark, data_dir, "tweet_lines"), out))
    return jobs.ingested_tweets(spark, out)


def streaming_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelling results applied to the current label table as they arrive."""
    out = new_work_dir(spark, "stream-label-upsert")
    _run(jobs.start_label_upsert(stream_table(spark, data_dir, "sentiment_labels"), out))
    return jobs.current_labels(spark, out)


def hourly_hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per posting hour; late tweets still count in their hour."""
    out = new_work_dir(spark, "stream-hourly-trends")
    _run(jobs.start_hourly_trends(stream_table(spark, data_dir, "raw_tweets"), out))
    return jobs.current_hourly_trends(spark, out)


HOURLY_HASHTAG_TRENDS_SQL = """
WITH t AS (SELECT try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
                  coalesce(list_filter(list_transform(entities.hashtags, lambda h: h.text),
                                       lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags
           FROM raw_tweets)
SELECT window_start, term, CAST(count(*) AS BIGINT) AS count
FROM (SELECT date_trunc('hour', ts) AS window_start, lower(unnest(tags)) AS term FROM t WHERE ts IS NOT NULL)
GROUP BY window_start, term"""
