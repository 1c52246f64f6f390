"""The insults here are made-up words."""

import random

import numpy as np
from pyspark.sql import functions as F

from tweetlab.llm.toxicity import Fit, drawn, fit_toxicity, score_toxicity


def make(n, seed=1):
    rng = random.Random(seed)
    plain = ["".join(rng.choice("aeioust") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.15)
        words = [rng.choice(plain) for _ in range(rng.randint(5, 200))]
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grumpzek", "Grumpzeks", "vlarn"])
        rows.append((i, " ".join(words), toxic if rng.random() < 0.5 else None, toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = make(3000)
    docs = spark.createDataFrame([(i, t, "x") for i, t, *_ in rows], "doc_id long, text string, Score string")
    labels = spark.createDataFrame([(i, k) for i, _, k, _ in rows if i % 7] + [(1, None), (None, 1)],
                                   "doc_id long, toxic int")
    learn = F.col("doc_id") % 4 != 2
    model = fit_toxicity(docs, labels, learn)
    truth = {i: y for i, *_, y in rows}
    got = {r.doc_id: r for r in score_toxicity(docs, model).filter("doc_id % 4 = 2").collect()}
    hits = [got[i].predicted == truth[i] for i in got]
    assert len(hits) == 750 and np.mean(hits) > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "vlarn " * 50_000)], "doc_id long, text string")
    scores = {r.doc_id: (r.score, r.predicted) for r in score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] and scores[2][1] == 0 and scores[3][1] == 1
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_sample_is_bounded_and_no_toxic_text_scores_zero(spark):
    rows = make(400, 2)
    docs = spark.createDataFrame([(i, t) for i, t, *_ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, fit=Fit(positives=10, unlabelled=50))
    assert {r.score for r in score_toxicity(docs, model).collect()} == {0.0}
    assert fit_toxicity(docs.limit(0), labels.limit(0)).prior == 0


def test_texts_are_drawn_from_tables_of_any_size(spark):
    rows = spark.range(100_000_000, numPartitions=8)
    # 6,000 of 50 billion are 12 of these.
    assert 2 <= rows.filter(drawn(F.col("id"), 6_000, 50_000_000_000)).count() <= 30
    assert rows.limit(9).filter(drawn(F.col("id"), 9, 9)).count() == 9
