"""Small hand-written cases: cleaning, tokenising, vocabulary, counts and scores."""

import pytest
from pyspark.sql import functions as F

from tweetlab.functions.text import clean_text, tokenize
from tweetlab.operators import corpus, entities
from tweetlab.sources import json_lines as jl

CLEANING = [
    (None, None),
    ("RT @ana_1: Great #News today https://t.co/x1", "great news today"),
    ("Tea &amp; cake 24/7", "tea amp cake 247"),
    ("Ça coûte 5€ 😀 déjà!", "ça coûte 5 déjà!"),
    ("awwww so cute", "a so cute"),
    ("mail bob@site.org now", "mail bob.org now"),
    ("rt rt twice", "rt twice"),
    ("RT @ana:", "rt"),
    ("@ana https://t.co/x 😀", None),
    ("don’t / don't", "dont don't"),
    ("a b\n\tc", "a b c"),
    ("café m²", "cafe m²"),
    ("http alone", "http alone"),
    ("\u0130STANBUL \u039f\u0394\u039f\u03a3", "istanbul \u03bf\u03b4\u03bf\u03c2"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    assert [got[i] for i in range(len(CLEANING))] == [e for _, e in CLEANING]


def test_cleaning_keeps_1000_code_points(spark):
    df = spark.createDataFrame([("x" * 999 + " bc",)], "t string")
    out = df.select(clean_text("t").alias("c")).first().c
    assert len(out) == 1000 and out.endswith(" ")


def test_length_filter_boundary(spark):
    df = spark.createDataFrame([("1", "a" * 20), ("2", "b" * 21)], "id_str string, full_text string")
    assert [r.id_str for r in corpus.clean_tweets(df).collect()] == ["2"]


def test_tokenize(spark):
    df = spark.createDataFrame([(None,), ("  a b \tc  ",), (" ",)], "t string")
    got = [r.k for r in df.select(tokenize("t").alias("k")).collect()]
    assert got == [[], ["a", "b", "c"], []]


# Made-up raw tweet lines, including a truncated one and a null URL.
TWEET_LINES = [
    '{"id_str":"1","entities":{"hashtags":[{"text":"Spark"},{"text":"spark"},{"text":"Data"}],'
    '"urls":[{"expanded_url":"https://Example.com/A"}]}}',
    '{"id_str":"2","entities":{"hashtags":[{"text":"SPARK"}],"urls":[]}}',
    '{"id_str":"3","entities":{"hashtags":[],"urls":[{"expanded_url":"https://example.com/a"}]}}',
    '{"id_str":"4"}',
    '{"id_str":"5",',
    '{"id_str":"6","entities":{"hashtags":[{"text":"Été"}],"urls":[{"expanded_url":null}]}}',
]


def test_entity_lines(spark):
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(TWEET_LINES)],
                                  "file_name string, line_no long, value string")
    parsed = jl.parse_lines(lines)
    assert [r.line_no for r in parsed.filter("reason != 'good'").collect()] == [5]
    doc = F.col("doc")
    tweets = parsed.filter("reason = 'good'").select(
        jl.field_as_string(doc, "$.id_str").alias("id_str"),
        jl.string_items(doc, "$.entities.hashtags", "text").alias("hashtags"),
        jl.string_items(doc, "$.entities.urls", "expanded_url").alias("urls"))
    got = {r.term: r["count"] for r in entities.count_entities(tweets).collect()}
    assert got == {"data": 1, "https://example.com/a": 2, "spark": 3, "été": 1}
    both = {r.id_str for r in entities.filter_entity_tweets(tweets, "both").collect()}
    either = {r.id_str for r in entities.filter_entity_tweets(tweets, "either").collect()}
    assert both == {"1"} and either == {"1", "2", "3", "6"}


TALLY = {("Negative", "Negative"): 62, ("Negative", "Neutral"): 18, ("Negative", "Positive"): 3,
         ("Neutral", "Negative"): 13, ("Neutral", "Neutral"): 31, ("Neutral", "Positive"): 3,
         ("Positive", "Negative"): 9, ("Positive", "Neutral"): 4, ("Positive", "Positive"): 7}


def test_histogram_bins(spark):
    df = spark.createDataFrame([(["a"] * n, ["u"]) for n in range(0, 11)], "hashtags array<string>, urls array<string>")
    got = {(r.kind, r.n_entities): r.tweets for r in entities.entity_histogram(df, bins=5).collect()}
    assert sum(v for (k, _), v in got.items() if k == "hashtag") == 11
    assert got[("url", 1)] == 11
    assert max(b for (k, b) in got if k == "hashtag") == 5
