from datetime import date, datetime

import pytest

from tests.oracle import assert_matches
from tweetlab.operators import topics
from tweetlab.operators.threads import reply_threads
from tweetlab.plans.labels import current_labels
from tweetlab.plans import topics as q

CASES = [(q.daily_hashtag_sentiment_job, q.DAILY_HASHTAG_SENTIMENT_SQL),
         (q.labelling_backlog_job, q.LABELLING_BACKLOG_SQL), (q.related_hashtags, q.RELATED_HASHTAGS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    path = f"{data_root}/{folder}"
    assert assert_matches(query(spark, path), sql, path) > 0


def test_day_is_utc_and_last_collection_counts(spark):
    tag = lambda *names: {"hashtags": [{"text": n} for n in names]}
    late = "Sun Mar 01 23:30:00 +0000 2026"
    tweets = spark.createDataFrame(
        [("1", datetime(2026, 3, 2), late, tag("Old"), "an older text that is long enough"),
         ("1", datetime(2026, 3, 3), late, tag("Rain", "rain"), "a newer text that is long enough"),
         ("2", datetime(2026, 3, 2), late, tag("RAIN"), "another text that is long enough"),
         ("3", datetime(2026, 3, 2), "soon", tag("rain"), None)],
        "id_str string, collected_at timestamp, created_at string, "
        "entities struct<hashtags: array<struct<text: string>>>, full_text string")
    labels = spark.createDataFrame(
        [("1", "Positive", datetime(2026, 3, 4), "a"), ("2", "Error: Blocked", datetime(2026, 3, 4), "a"),
         ("2", None, datetime(2026, 3, 5), "b"), ("3", "Negative", datetime(2026, 3, 4), "a")],
        "id_str string, sentiment_label string, labeled_at timestamp, run_id string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = [tuple(r) for r in topics.daily_hashtag_sentiment(tweets, labels).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows == [(date(2026, 3, 1), "rain", 1, 0, 0, 1, 1.0)]
    assert [tuple(r) for r in topics.labelling_backlog(tweets, labels).collect()] == \
        [("2", "another text that is long enough", 2)]


def test_related_hashtags(spark):
    tag = lambda *names: {"hashtags": [{"text": n} for n in names]}
    rows = [("1", 1, tag("b", "A", "a")), ("1", 0, tag("b", "old")), ("2", 1, tag("A", "B", "c")), ("2", 1, tag("A", "B", "c")),
            ("3", 1, tag("A")), ("4", 1, tag("d", None)), ("5", 1, None)]
    tweets = spark.createDataFrame(rows, "id_str string, collected_at int, entities struct<hashtags: array<struct<text: string>>>")
    got = sorted(tuple(r) for r in topics.related_hashtags(tweets).collect())
    assert got == [("a", "b", 2, 3, 2, 4 / 3), ("a", "c", 1, 3, 1, 4 / 3), ("b", "c", 1, 2, 1, 2.0)]
    assert topics.related_hashtags(tweets.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threads_equal_union_find(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    last = {}
    for r in spark.read.parquet(f"{path}/raw_tweets.parquet").select(
            "id_str", "collected_at", "in_reply_to_status_id_str", "user.id_str").toDF("id", "at", "parent", "author").collect():
        if r.id not in last or r.at > last[r.id].at:
            last[r.id] = r
    root = {}

    def find(i):
        root.setdefault(i, i)
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for r in last.values():
        if r.parent is not None:
            root[find(r.id)] = find(r.parent)
    label = {r.id_str: r.sentiment_label for r in current_labels(spark, path).collect()}
    members = {}
    for i in last:
        members.setdefault(find(i), []).append(i)
    expected = {}
    for ids in members.values():
        n, u, p = (sum(label.get(i) == c for i in ids) for c in ("Negative", "Neutral", "Positive"))
        if len(ids) > 1:
            authors = {last[i].author for i in ids} - {None}
            expected[min(ids)] = (len(ids), len(authors), n, u, p, (p - n) / (n + u + p) if n + u + p else None)
    got = q.reply_thread_sentiment_job(spark, path).collect()
    assert expected and len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected


def test_threads_with_loops_and_missing_tweets(spark):
    rows = [("1", "2"), ("2", "1"), ("3", "3"), ("5", "gone"), ("4", "gone"), ("6", None), ("7", "4"), ("7", "4")]
    tweets = spark.createDataFrame([(i, 0, p, {"id_str": None}) for i, p in rows],
                                   "id_str string, collected_at int, in_reply_to_status_id_str string, user struct<id_str: string>")
    labels = spark.createDataFrame([("5", "Negative", 0, "a")], "id_str string, sentiment_label string, labeled_at int, run_id string")
    got = sorted(tuple(r) for r in reply_threads(tweets, labels).collect())
    assert got == [("1", 2, 0, 0, 0, 0, None), ("4", 3, 0, 1, 0, 0, -1.0)]
