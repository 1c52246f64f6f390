import math
from collections import Counter

import duckdb
import pytest

from tests.oracle import assert_matches
from tweetlab.plans import corpus, sketches


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_null_profile(spark, folder):
    assert assert_matches(corpus.null_profile(spark, folder), corpus.NULL_PROFILE_SQL, folder) == 17


def test_drop_sparse_columns(spark, folder):
    profile = {r.column_name: r.null_pct for r in corpus.null_profile(spark, folder).collect()}
    kept = [r.column_name for r in corpus.drop_sparse_columns(spark, folder).orderBy("position").collect()]
    assert kept == [c for c in corpus.TWEET_COLUMNS if profile[c] <= 50]
    assert "entities" in kept


def exact_terms(folder):
    rows = duckdb.sql(f"""
        SELECT lang, list_filter(list_transform(entities.hashtags, lambda h: h.text), lambda x: x IS NOT NULL),
               list_filter(list_transform(entities.urls, lambda u: u.expanded_url), lambda x: x IS NOT NULL)
        FROM '{folder}/raw_tweets.parquet'""").fetchall()
    return rows


def test_approx_distinct_within_error(spark, folder):
    exact = {}
    for lang, tags, urls in exact_terms(folder):
        for kind, items in (("hashtag", tags or []), ("url", urls or [])):
            exact.setdefault((lang, kind), set()).update(x.lower() for x in items)
    got = {(r.lang, r.kind): r.approx_distinct for r in sketches.approx_distinct_terms(spark, folder).collect()}
    assert set(got) == {k for k, v in exact.items() if v}
    for k, v in got.items():
        assert abs(v - len(exact[k])) <= 0.05 * len(exact[k])


def test_heavy_hitters(spark, folder):
    c = Counter(t.lower() for _, tags, _ in exact_terms(folder) for t in (tags or []))
    n = sum(c.values())
    got = {r.term: r.approx_count for r in sketches.approx_top_hashtags(spark, folder).collect()}
    assert {t for t, k in c.items() if k >= 0.01 * n} <= set(got)
    assert all(c[t] >= 0.005 * n and abs(v - c[t]) <= 0.002 * n for t, v in got.items())


def test_length_quantiles_rank(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_tweets AS SELECT * FROM '{folder}/raw_tweets.parquet'")
    lengths = {}
    for lang, n in con.execute(f"WITH {corpus.CLEANED_SQL} SELECT lang, length(cleaned_text) FROM long_enough").fetchall():
        lengths.setdefault(lang, []).append(n)
    got = corpus.approx_text_length_quantiles(spark, folder).collect()
    assert {r.lang for r in got} == set(lengths)
    for r in got:
        xs = sorted(lengths[r.lang])
        assert r.rows == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1, (r.lang, q, v)
            assert not math.isnan(v)
