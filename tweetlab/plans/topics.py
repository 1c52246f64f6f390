"""Topics, reply threads and the next labelling run, over ``raw_tweets`` and ``sentiment_labels``.

The ``*_SQL`` constants state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tweetlab.operators import threads, topics
from tweetlab.operators.corpus import assign_batches
from tweetlab.operators.labelling import build_label_prompts
from tweetlab.plans.corpus import LABEL_BATCH, clean_sql
from tweetlab.plans.labels import CURRENT_LABELS_SQL
from tweetlab.session import new_work_dir
from tweetlab.sources.tables import read_table

log = logging.getLogger(__name__)


def daily_hashtag_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How people feel about each hashtag, day by day."""
    return topics.daily_hashtag_sentiment(read_table(spark, data_dir, "raw_tweets"),
                                          read_table(spark, data_dir, "sentiment_labels"))


DAILY_HASHTAG_SENTIMENT_SQL = f"""WITH {CURRENT_LABELS_SQL},
last AS (SELECT id_str, arg_max({{'at': created_at, 'tags': entities.hashtags}}, collected_at) AS t
         FROM raw_tweets GROUP BY id_str),
tagged AS (SELECT DISTINCT id_str, day, lower(tag.text) AS hashtag FROM (
  SELECT id_str, CAST(try_strptime(t.at, '%a %b %d %H:%M:%S +0000 %Y') AS DATE) AS day, unnest(t.tags) AS tag
  FROM last) WHERE day IS NOT NULL AND tag.text IS NOT NULL)
SELECT day, hashtag, count(*) AS tweets, count(*) FILTER (sentiment_label = 'Negative') AS negative,
       count(*) FILTER (sentiment_label = 'Neutral') AS neutral,
       count(*) FILTER (sentiment_label = 'Positive') AS positive, (positive - negative) / tweets AS net_sentiment
FROM tagged JOIN current USING (id_str) GROUP BY day, hashtag"""


def labelling_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet that still needs a label, in batches, with one prompt per batch written out."""
    backlog = topics.labelling_backlog(read_table(spark, data_dir, "raw_tweets"),
                                       read_table(spark, data_dir, "sentiment_labels"))
    batched = assign_batches(backlog, LABEL_BATCH, order=("id_str",))
    prompts = new_work_dir(spark, "label-prompts")
    build_label_prompts(batched).write.parquet(prompts)
    log.info("labelling prompts: %s", prompts)
    return batched.select("id_str", "cleaned_text", "failures", "batch_no", "pos")


LABELLING_BACKLOG_SQL = f"""WITH {CURRENT_LABELS_SQL},
last AS (SELECT id_str, arg_max({{'text': full_text}}, collected_at).text AS full_text FROM raw_tweets GROUP BY id_str),
cleaned AS (SELECT id_str, {clean_sql('full_text')} AS cleaned_text FROM last),
tried AS (SELECT id_str, count(*) AS failures FROM sentiment_labels GROUP BY id_str),
placed AS (SELECT id_str, cleaned_text, coalesce(failures, 0) AS failures, row_number() OVER (ORDER BY id_str) - 1 AS r
           FROM cleaned LEFT JOIN tried USING (id_str)
           WHERE length(cleaned_text) > 20 AND id_str NOT IN (SELECT id_str FROM current))
SELECT id_str, cleaned_text, failures, r // 20 AS batch_no, CAST(r % 20 AS INTEGER) AS pos FROM placed"""


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that share tweets, with how much more often than by chance."""
    return topics.related_hashtags(read_table(spark, data_dir, "raw_tweets"))


RELATED_HASHTAGS_SQL = """WITH
last AS (SELECT id_str, arg_max({'tags': entities.hashtags}, collected_at) AS t FROM raw_tweets GROUP BY id_str),
tagged AS (SELECT DISTINCT id_str, lower(tag.text) AS tag FROM (SELECT id_str, unnest(t.tags) AS tag FROM last)
           WHERE tag.text IS NOT NULL),
counts AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag),
pairs AS (SELECT a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS tweets
          FROM tagged a JOIN tagged b ON a.id_str = b.id_str AND a.tag < b.tag GROUP BY ALL)
SELECT hashtag_a, hashtag_b, tweets, a.n AS tweets_a, b.n AS tweets_b,
       tweets * (SELECT count(DISTINCT id_str) FROM tagged) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.tag = hashtag_a JOIN counts b ON b.tag = hashtag_b"""


def reply_thread_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations of two tweets or more: how large they are, who takes part and in what mood."""
    return threads.reply_threads(read_table(spark, data_dir, "raw_tweets"), read_table(spark, data_dir, "sentiment_labels"))
