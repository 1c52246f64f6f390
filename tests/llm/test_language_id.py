import random

import numpy as np
from pyspark.sql import functions as F

from tweetlab.llm.language_id import Fit, fit_language_model, fit_temperature, identify_language

SYLLABLES = {"aa": "the and ing ion ere".split(), "bb": "der ich sch ung ein".split(), "cc": "que ció los ará ñez".split()}


def text_in(lang, rng, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    truth = [(i, rng.choice("aabbcc"[::2]) * 2) for i in range(900)]
    rows = [(i, text_in(x, rng, rng.randint(4, 80)), x if i % 9 else None, "old") for i, x in truth]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score string")
    model = fit_language_model(docs, F.col("doc_id") % 5 != 0, fit=Fit(per_language=100))
    assert model.languages == ["aa", "bb", "cc"] and np.mean(model.weights != 0) < 0.2
    got = {r.doc_id: r for r in identify_language(docs, model).filter("doc_id % 5 = 0").collect()}
    truth = dict(truth)
    hits = [got[i].lang_pred == truth[i] for i in got]
    assert len(hits) == 180 and np.mean(hits) > 0.97
    assert abs(np.mean([r.score for r in got.values()]) - np.mean(hits)) < 0.1
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -!"), (4, "é"), (4, "é"), (5, "der ich " * 50_000)],
                                "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] in model.languages and got[5][0] == "bb"
    assert identify_language(odd.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "aa")], "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    assert {r.lang_pred for r in identify_language(docs, model).collect()} == {"und"}


def test_temperature_undoes_a_scale():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=(20_000, 3)) * 2
    p = np.exp(margins) / np.exp(margins).sum(1, keepdims=True)
    targets = (rng.random(len(p))[:, None] > p.cumsum(1)).sum(1)
    assert abs(fit_temperature(margins * 5, targets) - 5) < 0.3
