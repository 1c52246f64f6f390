"""The tweets here are made up for the test."""

import json

import pytest
from tweetlab.plans.loading import load_tweet_files, loaded_bad_lines, loaded_tweets


def tweet(i, *tags):
    return json.dumps({"id_str": str(i), "full_text": f"text {i}", "entities": {"hashtags": [{"text": t} for t in tags]}})


def log(rows):
    return {r.file_name: tuple(r)[1:] for r in rows.collect()}


def test_lines_keep_file_and_number(spark, tmp_path):
    landed, tables = tmp_path / "landed", str(tmp_path / "tables")
    (landed / "dt=1 a+b%20").mkdir(parents=True)
    odd = "dt=1 a+b%20/x[1]{é}.jsonl"
    (landed / odd).write_bytes(b"\xef\xbb\xbf" + "\n".join([tweet(1, "A", "b") + "\r", "", "﻿" + tweet(2), tweet(3)]).encode())
    (landed / "long.jsonl").write_text("".join(tweet(i, "t") + "\n" if i % 100 else "bad\n" for i in range(1, 5_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        first = log(load_tweet_files(spark, str(landed), tables))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == {odd: (4, 2, 2, 2, 2), "long.jsonl": (5000, 4950, 50, 100, 4950)}
    rows = {(r.file_name, r.line_no): r.id_str for r in loaded_tweets(spark, tables).collect()}
    assert rows == {(odd, 1): "1", (odd, 4): "3"} | {("long.jsonl", i): str(i) for i in range(1, 5001) if i % 100}
    bad = {(r.file_name, r.line_no, r.reason) for r in loaded_bad_lines(spark, tables).collect()}
    assert bad == {(odd, 2, "blank"), (odd, 3, "invalid_json")} | {("long.jsonl", i, "invalid_json") for i in range(100, 5001, 100)}

    files = sorted((tmp_path / "tables").rglob("*"))
    assert log(load_tweet_files(spark, str(landed), tables)) == first
    assert sorted((tmp_path / "tables").rglob("*")) == files
    (landed / "new.jsonl").write_text(tweet(9) + "\n" + tweet(9))
    (landed / "empty.jsonl").write_text("")
    (landed / "long.jsonl").write_text("changed later")
    assert log(load_tweet_files(spark, str(landed), tables)) == first | {"new.jsonl": (2, 2, 0, None, 0)}
    assert loaded_tweets(spark, tables).count() == 4954
