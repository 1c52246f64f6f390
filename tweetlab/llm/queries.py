"""The text operators applied to whole tables of a data folder; each takes (session, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.llm.common import written
from tweetlab.llm.decontamination import digest, mark_contamination
from tweetlab.llm.embedding_whitening import fit_whitening, whiten
from tweetlab.llm.language_id import fit_language_model, identify_language
from tweetlab.llm.license_scan import scan_licenses
from tweetlab.llm.periodic_runs import mark_runs
from tweetlab.llm.pii_surrogates import replace_pii, surrogate_collisions
from tweetlab.llm.quality_rules import apply_rules, learn_rules, text_statistics
from tweetlab.llm.secret_scan import KINDS, listed, scan_secrets
from tweetlab.llm.sentencepiece_codec import encode_pieces, share_model
from tweetlab.llm.simhash_dedup import near_duplicate_groups
from tweetlab.llm.top_k_search import top_k, whole_components
from tweetlab.llm.toxicity import fit_toxicity, score_toxicity
from tweetlab.llm.url_filter import Rule, filter_urls
from tweetlab.sources.tables import read_table

URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
#: Session setting that holds the secret key of the surrogates.
PII_KEY_CONF = "spark.tweetlab.surrogateKey"
PIECE_MODEL = "piece_bpe_32k.model"


def _fold(of: int) -> Column:
    """A document's fold among ``of``, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is withheld from the fit to measure it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), _fold(4) != 2)
    return score_toxicity(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, in whole numbers."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_components("embedding").alias("vector"))
    return top_k(vectors, "vec_id % 100 = 0", 10)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document: base phrases with their places, and all labels."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    places = F.col("base_places")
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = mark_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(F.col("items")).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def encode_corpus(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Piece ids of every text instead of the text, and whether decoding them gives it back."""
    encoded = encode_pieces(docs, share_model(spark, piece_model_path()), lossless="lossless")
    return encoded.withColumn("n_pieces", F.size("ids")).drop("text")


def pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding."""
    return encode_corpus(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host and path."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the plain shapes, and all places."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, shapes = F.col("secrets"), KINDS[:3]
    counts = [_count(spans, k).alias(f"n_{k}") for k in shapes]
    base = F.filter(spans, lambda s: s["kind"].isin(*shapes))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is withheld from the fit to measure it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.select("doc_id", "text", "lang"), _fold(5) != 0)
    return identify_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    The key comes from the session setting named by ``PII_KEY_CONF``; without one a new key
    is drawn, so surrogates then agree within this run only. Stops where two values of the
    corpus would get the same surrogate.
    """
    key = spark.conf.get(PII_KEY_CONF, None) or secrets.token_hex(32)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    if not surrogate_collisions(docs, key).isEmpty():
        raise ValueError("different values share a surrogate; use another key")
    return replace_pii(docs, key)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all and of the collapsed text."""
    runs = F.col("runs")
    found = mark_runs(docs.select("doc_id", "text"))
    longest = F.get(F.array_sort(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("back"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    length = -F.col("longest.back")
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.expr("-longest.back * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four widest directions of all, in one row for each direction."""
    vectors = read_table(spark, data_dir, "embeddings") \
        .select("vec_id", whole_components("embedding", 256).alias("vector")).filter("vector IS NOT NULL")
    model = fit_whitening(vectors, components=4)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it stays.

    Documents of under ten words, or with more than a fifth of their words in repeated
    stretches, fail outright. The others are judged by rules learned from the labelled ones.
    """
    docs = written(text_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    labels = (read_table(spark, data_dir, "labels").groupBy("doc_id")
              .agg(F.min("quality").alias("_low"), F.max("quality").alias("_high")).filter("_low = _high"))
    rules = learn_rules(docs.filter(~failed).join(labels, "doc_id"), F.col("_low") == 0, "doc_id")
    return apply_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")
