"""The insult, the credential and the benchmark item here are made up for the test."""

import random

import numpy as np

import corpus_pipeline
from tweetlab.llm.toxicity import ToxicityModel, score_toxicity, word_features


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(3, 8))) for _ in range(600)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    item = prose(30)
    texts = {i: prose(120) for i in range(300)}
    toxic = [i for i in range(300) if i % 5 == 0]
    for i in toxic:
        texts[i] = f"vlarnik {texts[i]} vlarnik"
    texts |= {301: texts[1], 302: f"{prose(60)} {item}", 303: f"{prose(100)} password = 'abcdef123456' {prose(9)}", 304: None}
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(texts) - set(toxic) - {301, 302}
    assert all(r.lossless for r in got.values())
    assert got[303].n_chars == len(texts[303]) - len("password = 'abcdef123456") + len("[secret]")


def test_whatever_is_called_toxic_goes(spark, tmp_path, monkeypatch):
    buckets = np.array([word_features(w)[0] for w in (b"vla", b"vlo")])
    model = ToxicityModel(buckets, np.array([2.0, 4.0]), -2.5, 0.1)
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels: model)
    spark.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "vla"), (2, "vlo"), (3, "plain"), (4, None)], "doc_id long, text string")
    scored = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert 0.3 < scored[1].score < 0.5 and scored[1].predicted == 1
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i, r in scored.items() if r.predicted == 0} == {3, 4}


def test_columns_named_like_results_stay(spark, tmp_path):
    spark.createDataFrame([(0, "")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["doc_id", "text", "n_words", "items", "Score", "predicted", "simhash", "secrets"]
    docs = spark.createDataFrame([(1, "some words", "a", "b", "c", "d", "e", "f")], names)
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).collect() == docs.collect(), name
    assert stage(spark, docs.limit(0), str(tmp_path)).columns == names
