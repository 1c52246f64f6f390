import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tweetlab.operators.components import components
from tweetlab.operators.near_texts import text_clusters
from tweetlab.operators.skew import join_facts
from tweetlab.plans import corpus
from tweetlab.session import work_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_equal_all_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = Counter(r.cleaned_text for r in corpus.clean_tweets(spark, path).collect())
    texts = sorted(rows)[:2500]
    rows = {t: rows[t] for t in texts}
    words, holders = [set(t.split()) for t in texts], {}
    for i, w in enumerate(words):
        for one in w:
            holders.setdefault(one, []).append(i)
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    pairs = []
    for i, w in enumerate(words):
        shared = Counter(j for one in w for j in holders[one] if j < i)
        pairs += [(i, j) for j, n in shared.items() if 5 * n >= 4 * (len(w) + len(words[j]) - n)]
    for i, j in pairs:
        root[max(find(i), find(j))] = min(find(i), find(j))
    table = spark.createDataFrame([(t,) for t, n in rows.items() for _ in range(n)], "cleaned_text string")
    got = {r.cleaned_text: r for r in text_clusters(table).collect()}
    assert set(got) == set(texts)
    assert sum(got[texts[i]].cluster_text != got[texts[j]].cluster_text for i, j in pairs) <= max(1, 0.05 * len(pairs))
    groups = {}
    for i, t in enumerate(texts):
        assert got[t].text_rows == rows[t]
        assert groups.setdefault(got[t].cluster_text, find(i)) == find(i)
    for name in groups:
        members = [t for t in texts if got[t].cluster_text == name]
        assert name == min(members) and got[name].cluster_rows == sum(rows[t] for t in members)


def test_empty_table_and_texts_without_words(spark):
    table = spark.createDataFrame([(None,), ("",), (" ",)], "cleaned_text string")
    assert text_clusters(table).count() == text_clusters(table.limit(0)).count() == 0


def test_near_pairs_are_found_among_many_half_alike_texts(spark):
    posts = [f"update {i % 40} place{i} now live brand" for i in range(4000)]  # made up for the test
    table = spark.createDataFrame([(t + tag,) for t in posts for tag in ("", " extra")], "cleaned_text string")
    got = {r.cleaned_text: r.cluster_text for r in text_clusters(table).collect()}
    assert sum(got[t] != got[t + " extra"] for t in posts) <= 0.05 * len(posts)
    assert all(name in (t, t.removesuffix(" extra")) for t, name in got.items())


def test_files_written_are_no_multiple_of_the_texts(spark, tmp_path):
    draw = random.Random(1)  # words made up for the test
    texts = [(" ".join(f"{draw.getrandbits(40):x}" for _ in range(20)),) for _ in range(5000)]
    spark.createDataFrame(texts, "cleaned_text string").write.parquet(str(tmp_path / "texts"))
    work = Path(work_root(spark).removeprefix("file:"))

    def size(folder):
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    before = size(work)
    assert text_clusters(spark.read.parquet(str(tmp_path / "texts"))).count() == 5000
    assert size(work) - before < 2 * size(tmp_path)


def test_star_is_spread_and_stays_one_component(spark):
    star = spark.range(1, 200_001, numPartitions=8).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    facts = spark.createDataFrame([(0, 200_000, "x")], "a long, n long, fact string")
    joined = join_facts(star, facts, ["a"], "n")
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) <= 25_000
    assert components(star).agg(F.countDistinct("component"), F.count("*")).first()[:] == (1, 200_001)
