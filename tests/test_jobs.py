import duckdb
import pytest

from tests.oracle import assert_matches
from tweetlab.plans import corpus, jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_line_word_count_job(spark, folder):
    assert assert_matches(jobs.line_word_count_job(spark, folder), corpus.LINE_WORD_COUNT_SQL, folder) > 0


def test_entity_listing_job(spark, folder):
    assert assert_matches(jobs.entity_listing_job(spark, folder), jobs.ENTITY_LISTING_JOB_SQL, folder) > 0


def test_running_count_update(spark, folder):
    assert assert_matches(jobs.running_count_update(spark, folder), jobs.RUNNING_COUNT_UPDATE_SQL, folder) > 0


def test_collections_add_up_and_a_rerun_changes_nothing(spark, tmp_path):
    counts = lambda *rows: spark.createDataFrame(rows, "term string, count bigint")
    state, before = str(tmp_path / "state"), counts(("x", 2), ("y", 1))
    apply = lambda name, *rows: sorted(map(tuple, jobs.apply_collection(state, name, counts(*rows), before).collect()))
    first = apply("monday", ("x", 5))
    assert first == [("x", 2, 5, 7), ("y", 1, 0, 1)]
    second = apply("tuesday", ("x", 1), ("z", 3))
    assert second == [("x", 7, 1, 8), ("y", 1, 0, 1), ("z", 0, 3, 3)]
    files = sorted(tmp_path.rglob("*"))
    assert apply("monday", ("x", 5)) == first and apply("tuesday", ("x", 1)) == second
    assert sorted(tmp_path.rglob("*")) == files


def test_entity_listing_order(spark, folder):
    lines = jobs.entity_listing(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    texts = [r.line for r in lines]
    assert texts[0] == "Hashtags:"
    h = texts.index("URLs:")
    assert texts[h - 1] == ""
    rows = duckdb.sql(f"""
        SELECT id_str, collected_at,
               coalesce(list_filter(list_transform(entities.hashtags, lambda x: x.text), lambda x: x IS NOT NULL), []) AS h,
               coalesce(list_filter(list_transform(entities.urls, lambda x: x.expanded_url), lambda x: x IS NOT NULL), []) AS u
        FROM '{folder}/raw_tweets.parquet' ORDER BY id_str, collected_at""").fetchall()
    rows = [r for r in rows if r[2] and r[3]]
    assert texts[1:h - 1] == [t for r in rows for t in r[2]]
    assert texts[h + 1:] == [t for r in rows for t in r[3]]
