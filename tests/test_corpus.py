import pytest

from tests.oracle import assert_matches
from tweetlab.operators.corpus import assign_batches
from tweetlab.plans import corpus as q

CASES = [
    (q.clean_text, q.CLEAN_TEXT_SQL),
    (q.clean_tweets, q.CLEAN_TWEETS_SQL),
    (q.tokenize, q.TOKENIZE_SQL),
    (q.word_count, q.WORD_COUNT_SQL),
    (q.token_frequencies, q.TOKEN_FREQUENCIES_SQL),
    (q.build_vocabulary, q.BUILD_VOCABULARY_SQL),
    (q.cap_rows, q.CAP_ROWS_SQL),
    (q.sample_rows, q.SAMPLE_ROWS_SQL),
    (q.stage_counts, q.STAGE_COUNTS_SQL),
    (q.assign_batches, q.ASSIGN_BATCHES_SQL),
    (q.encode_tokens, q.ENCODE_TOKENS_SQL),
    (q.vocabulary_coverage, q.VOCABULARY_COVERAGE_SQL),
    (q.repeated_cleaned_texts, q.REPEATED_CLEANED_TEXTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    path = f"{data_root}/{folder}"
    assert assert_matches(query(spark, path), sql, path) > 0


def test_batches_by_bucket_take_one_shuffle(spark):
    rows = spark.createDataFrame([(str(i), "same") for i in range(300)] + [("x", "same")] * 700, "id_str string, cleaned_text string")
    batched = assign_batches(rows, 20, buckets=4)
    assert batched._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    found = {}
    for r in batched.collect():
        found.setdefault((r.bucket, r.batch_no), []).append(r.pos)
    assert sum(map(len, found.values())) == 1000 and {b for b, _ in found} == {0, 1, 2, 3}
    for (bucket, batch), places in found.items():
        last = (bucket, batch + 1) not in found
        assert sorted(places) == list(range(len(places))) and (last or len(places) == 20)
    assert max(20 * n + 20 for _, n in found) < 350
