"""Documents made ready for training: five stages, each over all that the one before kept.

Toxic documents go, one document of each group of near duplicates stays, documents with
benchmark passages go, secrets are cut out, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.llm.common import written
from tweetlab.llm.decontamination import mark_contamination
from tweetlab.llm.queries import encode_corpus
from tweetlab.llm.secret_scan import redact_secrets
from tweetlab.llm.simhash_dedup import drop_near_duplicates
from tweetlab.llm.toxicity import fit_toxicity, score_toxicity
from tweetlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not call toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    marked = score_toxicity(docs.withColumnsRenamed({"score": "_score", "predicted": "_predicted"}), model) \
        .filter("predicted = 0").drop("score", "predicted")
    return marked.withColumnsRenamed({"_score": "score", "_predicted": "predicted"})


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    own = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    marked = mark_contamination(docs.withColumnsRenamed(own), read_table(spark, data_dir, "benchmark"))
    return marked.filter(~F.col("contaminated")).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def cut_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and the lengths brought in line."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding."""
    return encode_corpus(spark, docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("decontamination", drop_contaminated),
          ("secrets", cut_secrets), ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
