"""Continuous versions of the counting, ingest, labelling and trend jobs.

Each job is a Structured Streaming query whose ``foreachBatch`` writes every
micro-batch into its own ``batch_id=N`` folder with overwrite. The query's checkpoint
records which batches are committed; a batch replayed after a failure rewrites the
same folder with the same rows, so a restart neither loses nor double-counts input.
The current result is a read over those folders:

* entity counts: per-batch term counts (no state store), summed on read;
* tweet ingest: parsed rows and quarantined lines, appended per batch;
* label upsert: each batch's latest label per tweet; the newest across batches wins;
* hourly trends: per-batch counts by posting hour (no state store), summed on read, so
  a tweet counts in its hour however late it arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlab.operators import labels as lab
from tweetlab.plans.ingest import tweet_fields
from tweetlab.sources import json_lines as jl
from tweetlab.sources import versioned
from tweetlab.sources.tables import read_if_present

# Tweet times look like "Sun Mar 01 00:07:27 +0000 2026". Spark cannot parse the
# day-of-week field, so it is matched and dropped, and the year moved to the front.
CREATED_AT_PATTERN = r"^[A-Za-z]{3} ([A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000 ([0-9]{4})$"
CREATED_AT_FORMAT = "yyyy MMM dd HH:mm:ss Z"


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _start(stream: DataFrame, checkpoint: str, handler, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    found = read_if_present(spark, root)
    return spark.createDataFrame([], schema) if found is None else found


# -- entity counts -----------------------------------------------------------


def start_entity_counts(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Count lower-cased hashtags and URLs of good lines as they land.

    Writes per-batch counts to ``out_dir/counts`` and bad lines to ``out_dir/bad_lines``.
    """
    counts_root, bad_root = os.path.join(out_dir, "counts"), os.path.join(out_dir, "bad_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = jl.parse_lines(batch)
        doc = F.col("doc")
        terms = F.concat(jl.string_items(doc, "$.entities.hashtags", "text"),
                         jl.string_items(doc, "$.entities.urls", "expanded_url"))
        good = parsed.filter(F.col("reason") == jl.GOOD)
        counts = (good.select(F.explode(F.transform(terms, F.lower)).alias("term"))
                  .groupBy("term").agg(F.count(F.lit(1)).alias("count")))
        counts.write.mode("overwrite").parquet(_batch_dir(counts_root, batch_id))
        bad = parsed.filter(F.col("reason") != jl.GOOD).select("file_name", "line_no", "value", "reason")
        bad.write.mode("overwrite").parquet(_batch_dir(bad_root, batch_id))

    return _start(lines, os.path.join(out_dir, "_checkpoint"), handle, trigger)


SNAPSHOT_PREFIX = "upto="


def current_entity_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the latest compacted snapshot plus the batches written after it."""
    deltas = _read_batches(spark, os.path.join(out_dir, "counts"), "term string, count bigint, batch_id int")
    snapshots_root = os.path.join(out_dir, "snapshots")
    done = versioned.versions(spark, snapshots_root, SNAPSHOT_PREFIX)
    parts = deltas.select("term", "count")
    if done:
        upto = done[-1]
        snapshot = spark.read.parquet(os.path.join(snapshots_root, f"{SNAPSHOT_PREFIX}{upto}"))
        parts = snapshot.unionByName(deltas.filter(F.col("batch_id") > upto).select("term", "count"))
    return parts.groupBy("term").agg(F.sum("count").cast("long").alias("count"))


def compact_entity_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Fold every committed batch into a snapshot of totals; returns the last batch folded.

    Later reads start from the snapshot and add only newer batches, so reading the
    result does not grow with the number of batches. Batch folders are kept.
    """
    counts = read_if_present(spark, os.path.join(out_dir, "counts"))
    if counts is None:
        return None
    latest = counts.agg(F.max("batch_id")).first()[0]
    done = versioned.versions(spark, os.path.join(out_dir, "snapshots"), SNAPSHOT_PREFIX)
    if latest is None or (done and done[-1] >= latest):
        return done[-1] if done else None
    deltas = spark.read.parquet(os.path.join(out_dir, "counts")).filter(F.col("batch_id") <= latest)
    base = None
    if done:
        base = spark.read.parquet(os.path.join(out_dir, "snapshots", f"{SNAPSHOT_PREFIX}{done[-1]}"))
        deltas = deltas.filter(F.col("batch_id") > done[-1])
    parts = deltas.select("term", "count")
    if base is not None:
        parts = base.unionByName(parts)
    totals = parts.groupBy("term").agg(F.sum("count").cast("long").alias("count"))
    totals.write.mode("errorifexists").parquet(os.path.join(out_dir, "snapshots", f"{SNAPSHOT_PREFIX}{latest}"))
    return latest


# -- tweet ingest --------------------------------------------------------------


def start_tweet_ingest(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse landing lines into ``out_dir/tweets`` and quarantine bad ones in ``out_dir/quarantine``."""
    tweets_root, bad_root = os.path.join(out_dir, "tweets"), os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = jl.parse_lines(batch).persist()
        try:
            good = parsed.filter(F.col("reason") == jl.GOOD)
            good.select("file_name", "line_no", *[c.alias(n) for n, c in tweet_fields()]) \
                .write.mode("overwrite").parquet(_batch_dir(tweets_root, batch_id))
            parsed.filter(F.col("reason") != jl.GOOD).select("file_name", "line_no", "value", "reason") \
                .write.mode("overwrite").parquet(_batch_dir(bad_root, batch_id))
        finally:
            parsed.unpersist()

    return _start(lines, os.path.join(out_dir, "_checkpoint"), handle, trigger)


INGESTED_SCHEMA = ("file_name string, line_no bigint, id_str string, full_text string, created_at string, "
                   "lang string, user_id_str string, hashtags array<string>, urls array<string>")


def ingested_tweets(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _read_batches(spark, os.path.join(out_dir, "tweets"), INGESTED_SCHEMA + ", batch_id int")
    return rows.drop("batch_id")


# -- label upsert --------------------------------------------------------------


def start_label_upsert(labels: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving labelling rows into the current label table at ``out_dir/changes``."""
    root = os.path.join(out_dir, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lab.label_upsert(batch).write.mode("overwrite").parquet(_batch_dir(root, batch_id))

    return _start(labels, os.path.join(out_dir, "_checkpoint"), handle, trigger)


def current_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = _read_batches(spark, os.path.join(out_dir, "changes"),
                            "id_str string, sentiment_label string, labeled_at timestamp, run_id string, "
                            "batch_id int")
    return lab.latest_labels(changes.drop("batch_id"))


# -- hourly hashtag trends -----------------------------------------------------


def posted_at(col: str = "created_at"):
    """Posting time parsed from the tweet's ``created_at`` text (UTC); null if unparseable."""
    c = F.col(col)
    text = F.concat_ws(" ", F.regexp_extract(c, CREATED_AT_PATTERN, 2), F.regexp_extract(c, CREATED_AT_PATTERN, 1),
                       F.lit("+0000"))
    return F.when(c.rlike(CREATED_AT_PATTERN), F.try_to_timestamp(text, F.lit(CREATED_AT_FORMAT)))


def start_hourly_trends(tweets: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Hashtag occurrences per posting hour of each batch, written to ``out_dir/changes``."""
    root = os.path.join(out_dir, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = F.coalesce(F.filter("entities.hashtags.text", lambda x: x.isNotNull()), F.array().cast("array<string>"))
        tags = batch.select(posted_at().alias("posted_at"), F.explode(F.transform(names, F.lower)).alias("term"))
        counts = (tags.filter(F.col("posted_at").isNotNull())
                  .groupBy(F.window("posted_at", "1 hour").alias("w"), "term").agg(F.count(F.lit(1)).alias("count")))
        counts.select(F.col("w.start").alias("window_start"), "term", "count") \
            .write.mode("overwrite").parquet(_batch_dir(root, batch_id))

    return _start(tweets, os.path.join(out_dir, "_checkpoint"), handle, trigger)


def current_hourly_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = _read_batches(spark, os.path.join(out_dir, "changes"),
                            "window_start timestamp, term string, count bigint, batch_id int")
    return changes.groupBy("window_start", "term").agg(F.sum("count").cast("long").alias("count"))
