import pytest

from tests.oracle import assert_matches
from tweetlab.plans import entities as q

CASES = [
    (q.extract_entities, q.EXTRACT_ENTITIES_SQL),
    (q.explode_entities, q.EXPLODE_ENTITIES_SQL),
    (q.entity_counts, q.ENTITY_COUNTS_SQL),
    (q.entity_counts_url_case_kept, q.ENTITY_COUNTS_URL_CASE_KEPT_SQL),
    (q.entity_counts_by_kind, q.ENTITY_COUNTS_BY_KIND_SQL),
    (q.top_terms, q.TOP_TERMS_SQL),
    (q.counts_by_frequency, q.COUNTS_BY_FREQUENCY_SQL),
    (q.entity_histogram, q.ENTITY_HISTOGRAM_SQL),
    (q.top_hashtags_by_language, q.TOP_HASHTAGS_BY_LANGUAGE_SQL),
    (q.user_entity_counts, q.USER_ENTITY_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    path = f"{data_root}/{folder}"
    assert assert_matches(query(spark, path), sql, path) > 0


def test_entities_from_text_matches_python_regex(spark, data_root):
    import re
    from collections import Counter

    import duckdb

    folder = f"{data_root}/odd"
    url = re.compile(r"https?://\S+")
    tag = re.compile(r"(?<![\w&])#(\w+)")
    expected = Counter()
    for id_str, text in duckdb.sql(f"SELECT id_str, full_text FROM '{folder}/raw_tweets.parquet'").fetchall():
        text = text or ""
        urls = url.findall(text)
        tags = tag.findall(url.sub("", text))
        expected[(id_str, tuple(tags), tuple(urls))] += 1
    got = Counter((r.id_str, tuple(r.hashtags), tuple(r.urls))
                  for r in q.entities_from_text(spark, folder).collect())
    assert got == expected
