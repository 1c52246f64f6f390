import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_matches, normalised
from tweetlab.plans import labels, state


def test_snapshot_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_matches(state.tweet_snapshot_upsert(spark, folder),
                              state.TWEET_SNAPSHOT_UPSERT_SQL, folder) > 0


def test_snapshot_batches_in_time_order_and_rerun(spark, odd, tmp_path):
    tweets = spark.read.parquet(f"{odd}/raw_tweets.parquet")
    cuts = [dt.datetime(2026, 3, 8), dt.datetime(2026, 3, 15)]
    batches = [tweets.filter(F.col("collected_at") < cuts[0]),
               tweets.filter((F.col("collected_at") >= cuts[0]) & (F.col("collected_at") < cuts[1])),
               tweets.filter(F.col("collected_at") >= cuts[1])]
    root = str(tmp_path / "snap")
    for b in batches:
        result = state.upsert_tweets(spark, root, b)
    once = state.upsert_tweets(spark, str(tmp_path / "once"), tweets)
    assert normalised(result.collect()) == normalised(once.collect())
    again = state.upsert_tweets(spark, root, tweets)
    assert normalised(again.collect()) == normalised(once.collect())


def test_label_merge_by_runs_equals_one_merge(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/sentiment_labels.parquet")
    runs = [r.run_id for r in rows.select("run_id").distinct().orderBy("run_id").collect()]
    root = str(tmp_path / "labels")
    for run in runs:
        result = state.upsert_labels(spark, root, rows.filter(F.col("run_id") == run))
    once = labels.current_labels(spark, odd)
    assert normalised(result.collect()) == normalised(once.collect())


def test_only_errors_give_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([("1", None, None, "r")], "id_str string, sentiment_label string, labeled_at timestamp, run_id string")
    assert state.upsert_labels(spark, str(tmp_path / "t"), rows).count() == 0
