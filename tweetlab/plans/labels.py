"""Label queries over ``sentiment_labels`` (and ``raw_tweets`` for languages).

The ``*_SQL`` constants state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.functions.labels import encode_label, normalize_label as normalize_column
from tweetlab.functions.text import WS
from tweetlab.operators import labels as lab
from tweetlab.sources.tables import read_table

LABELS = "sentiment_labels"


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELS)


# DuckDB: the trimmed, capitalised answer, or Neutral when it is not a class name.
NORMALISED_SQL = f"""CASE WHEN (upper(substr(regexp_replace(sentiment_label, '^[{WS}]+|[{WS}]+$', '', 'g'), 1, 1))
            || lower(substr(regexp_replace(sentiment_label, '^[{WS}]+|[{WS}]+$', '', 'g'), 2)))
           IN ('Negative', 'Neutral', 'Positive')
      THEN upper(substr(regexp_replace(sentiment_label, '^[{WS}]+|[{WS}]+$', '', 'g'), 1, 1))
            || lower(substr(regexp_replace(sentiment_label, '^[{WS}]+|[{WS}]+$', '', 'g'), 2))
      ELSE 'Neutral' END"""


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored label trimmed and capitalised; anything else becomes Neutral."""
    return _labels(spark, data_dir).select(
        "id_str", F.col("sentiment_label").alias("raw_label"),
        normalize_column("sentiment_label").alias("sentiment_label"))


NORMALIZE_LABEL_SQL = f"""SELECT id_str, sentiment_label AS raw_label,
  {NORMALISED_SQL} AS sentiment_label FROM sentiment_labels"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id of each stored label; -1 for anything that is not an exact class name."""
    return _labels(spark, data_dir).select("id_str", "sentiment_label",
                                           encode_label("sentiment_label").alias("label_id"))


ENCODE_LABELS_SQL = """SELECT id_str, sentiment_label,
  CAST(CASE sentiment_label WHEN 'Negative' THEN 0 WHEN 'Neutral' THEN 1 WHEN 'Positive' THEN 2
       ELSE -1 END AS INTEGER) AS label_id FROM sentiment_labels"""


def split_label_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows flagged as failed when the label is an error string."""
    return lab.split_label_errors(_labels(spark, data_dir))


SPLIT_LABEL_ERRORS_SQL = """SELECT id_str, sentiment_label, starts_with(sentiment_label, 'Error:') AS failed
FROM sentiment_labels WHERE sentiment_label IS NOT NULL"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored label value among usable labels."""
    return lab.label_distribution(_labels(spark, data_dir))


LABEL_DISTRIBUTION_SQL = """SELECT sentiment_label, CAST(count(*) AS BIGINT) AS count
FROM sentiment_labels WHERE sentiment_label IS NOT NULL AND NOT starts_with(sentiment_label, 'Error:')
GROUP BY sentiment_label"""


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per error string."""
    return lab.error_distribution(_labels(spark, data_dir))


ERROR_DISTRIBUTION_SQL = """SELECT sentiment_label, CAST(count(*) AS BIGINT) AS count
FROM sentiment_labels WHERE starts_with(sentiment_label, 'Error:') GROUP BY sentiment_label"""


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current label per tweet: errors dropped, answers normalised, latest wins."""
    return lab.label_upsert(_labels(spark, data_dir))


CURRENT_LABELS_SQL = f"""
current AS (
  SELECT id_str, arg_max(sentiment_label, (labeled_at, run_id, sentiment_label)) AS sentiment_label,
         max(labeled_at) AS labeled_at, arg_max(run_id, (labeled_at, run_id, sentiment_label)) AS run_id
  FROM (SELECT id_str, {NORMALISED_SQL} AS sentiment_label, labeled_at, run_id
        FROM sentiment_labels
        WHERE sentiment_label IS NOT NULL AND NOT starts_with(sentiment_label, 'Error:'))
  GROUP BY id_str
)"""

LABEL_UPSERT_SQL = f"WITH {CURRENT_LABELS_SQL} SELECT id_str, sentiment_label, labeled_at, run_id FROM current"


def label_distribution_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labels per tweet language, counted as distinct tweets."""
    current = current_labels(spark, data_dir)
    langs = (read_table(spark, data_dir, "raw_tweets").groupBy("id_str")
             .agg(F.max("lang").alias("lang")))
    joined = current.join(langs, "id_str")
    return joined.groupBy("lang", "sentiment_label").agg(F.countDistinct("id_str").alias("tweets"))


LABEL_DISTRIBUTION_BY_LANGUAGE_SQL = f"""WITH {CURRENT_LABELS_SQL},
langs AS (SELECT id_str, max(lang) AS lang FROM raw_tweets GROUP BY id_str)
SELECT lang, sentiment_label, CAST(count(DISTINCT id_str) AS BIGINT) AS tweets
FROM current JOIN langs USING (id_str) GROUP BY lang, sentiment_label"""


def labelling_run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every two labelling runs agree on the tweets that both labelled."""
    return lab.run_agreement(_labels(spark, data_dir))


LABELLING_RUN_AGREEMENT_SQL = f"""WITH latest AS (
  SELECT run_id, id_str, arg_max(label, (labeled_at, label)) AS label
  FROM (SELECT run_id, id_str, labeled_at, {NORMALISED_SQL} AS label FROM sentiment_labels
        WHERE sentiment_label IS NOT NULL AND NOT starts_with(sentiment_label, 'Error:'))
  GROUP BY run_id, id_str),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n, avg((a.label = b.label)::INT) AS agreement,
                 avg((a.label = 'Negative')::INT) * avg((b.label = 'Negative')::INT)
                 + avg((a.label = 'Neutral')::INT) * avg((b.label = 'Neutral')::INT)
                 + avg((a.label = 'Positive')::INT) * avg((b.label = 'Positive')::INT) AS e
          FROM latest a JOIN latest b ON a.id_str = b.id_str AND a.run_id < b.run_id GROUP BY ALL)
SELECT run_a, run_b, n AS tweets, agreement, CASE WHEN e < 1 THEN (agreement - e) / (1 - e) END AS kappa FROM pairs"""
