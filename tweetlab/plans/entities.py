"""Entity queries over the collected tweet table (``raw_tweets``).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over the same
tables, registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.operators import entities as ent
from tweetlab.sources.tables import read_table

TWEETS = "raw_tweets"

# DuckDB: per tweet, hashtag texts and expanded URLs with null items dropped.
EXTRACTED_SQL = """
extracted AS (
  SELECT id_str, lang, "user".id_str AS user_id_str,
         coalesce(list_filter(list_transform(entities.hashtags, lambda h: h.text),
                              lambda x: x IS NOT NULL), []::VARCHAR[]) AS hashtags,
         coalesce(list_filter(list_transform(entities.urls, lambda u: u.expanded_url),
                              lambda x: x IS NOT NULL), []::VARCHAR[]) AS urls
  FROM raw_tweets
)"""


def tweets_with_entities(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    tweets = read_table(spark, data_dir, TWEETS)
    return tweets.select("id_str", *extra, ent.hashtag_texts().alias("hashtags"),
                         ent.url_texts().alias("urls"))


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tweet, its hashtag texts and expanded URLs in list order, case kept."""
    return tweets_with_entities(spark, data_dir)


EXTRACT_ENTITIES_SQL = f"""WITH {EXTRACTED_SQL}
SELECT id_str, hashtags, urls FROM extracted"""


def filter_entity_tweets_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets with at least one hashtag and at least one URL."""
    return ent.filter_entity_tweets(tweets_with_entities(spark, data_dir), "both")


def filter_entity_tweets_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets with at least one hashtag or at least one URL."""
    return ent.filter_entity_tweets(tweets_with_entities(spark, data_dir), "either")


def fill_empty_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity lists with each empty list replaced by the sentinel ``['0']``."""
    return ent.fill_empty_entities(tweets_with_entities(spark, data_dir))


def explode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag or URL occurrence, hashtags first within a tweet."""
    return ent.explode_entities(tweets_with_entities(spark, data_dir))


EXPLODE_ENTITIES_SQL = f"""WITH {EXTRACTED_SQL}
SELECT id_str, 'hashtag' AS kind, CAST(generate_subscripts(hashtags, 1) AS INTEGER) AS pos,
       unnest(hashtags) AS term FROM extracted
UNION ALL
SELECT id_str, 'url' AS kind, CAST(generate_subscripts(urls, 1) AS INTEGER) AS pos,
       unnest(urls) AS term FROM extracted"""


def entities_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags and URLs found in the message text rather than the entities field."""
    return ent.entities_from_text(read_table(spark, data_dir, TWEETS))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every lower-cased hashtag and URL, in one key space."""
    return ent.count_entities(tweets_with_entities(spark, data_dir))


ENTITY_COUNTS_SQL = f"""WITH {EXTRACTED_SQL}
SELECT term, CAST(count(*) AS BIGINT) AS count
FROM (SELECT lower(unnest(list_concat(hashtags, urls))) AS term FROM extracted)
GROUP BY term"""


def entity_counts_url_case_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity counts with hashtags lower-cased and URLs kept as written."""
    return ent.count_entities(tweets_with_entities(spark, data_dir), lower_urls=False)


ENTITY_COUNTS_URL_CASE_KEPT_SQL = f"""WITH {EXTRACTED_SQL}
SELECT term, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(list_concat(list_transform(hashtags, lambda x: lower(x)), urls)) AS term
      FROM extracted)
GROUP BY term"""


def entity_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag and URL occurrences counted apart."""
    return ent.count_entities_by_kind(tweets_with_entities(spark, data_dir))


ENTITY_COUNTS_BY_KIND_SQL = f"""WITH {EXTRACTED_SQL}
SELECT kind, term, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT 'hashtag' AS kind, lower(unnest(hashtags)) AS term FROM extracted
  UNION ALL
  SELECT 'url' AS kind, lower(unnest(urls)) AS term FROM extracted)
GROUP BY kind, term"""


def top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 most frequent lower-cased hashtags and URLs."""
    return ent.top_terms(entity_counts(spark, data_dir), k)


TOP_TERMS_SQL = f"""WITH counts AS ({ENTITY_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count
FROM counts ORDER BY count DESC, term LIMIT 20"""


def counts_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity count ranked from most to least frequent (ties by term bytes)."""
    from tweetlab.operators.ranking import with_row_index
    counts = entity_counts(spark, data_dir)
    ranked = with_row_index(counts, [F.desc("count"), F.asc("term")], "_i")
    return ranked.select((F.col("_i") + 1).alias("rank"), "term", "count")


COUNTS_BY_FREQUENCY_SQL = f"""WITH counts AS ({ENTITY_COUNTS_SQL})
SELECT row_number() OVER (ORDER BY count DESC, term) AS rank, term, count FROM counts"""


def entity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tweets (with either kind) carry each number of hashtags and of URLs."""
    either = ent.filter_entity_tweets(tweets_with_entities(spark, data_dir), "either")
    return ent.entity_histogram(either)


ENTITY_HISTOGRAM_SQL = f"""WITH {EXTRACTED_SQL},
kept AS (SELECT * FROM extracted WHERE len(hashtags) > 0 OR len(urls) > 0)
SELECT 'hashtag' AS kind, CAST(len(hashtags) AS INTEGER) AS n_entities,
       CAST(count(*) AS BIGINT) AS tweets FROM kept GROUP BY 1, 2
UNION ALL
SELECT 'url', CAST(len(urls) AS INTEGER), CAST(count(*) AS BIGINT) FROM kept GROUP BY 1, 2"""


def top_hashtags_by_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent lower-cased hashtags within each tweet language."""
    tweets = tweets_with_entities(spark, data_dir, "lang")
    tags = tweets.select("lang", F.explode(F.transform("hashtags", F.lower)).alias("term"))
    counts = tags.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("count"))
    return ent.top_terms_per_group(counts, "lang", k)


TOP_HASHTAGS_BY_LANGUAGE_SQL = f"""WITH {EXTRACTED_SQL},
counts AS (SELECT lang, term, CAST(count(*) AS BIGINT) AS count
           FROM (SELECT lang, lower(unnest(hashtags)) AS term FROM extracted) GROUP BY lang, term),
ranked AS (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, term)
                  AS INTEGER) AS rank, term, count FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""


def user_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: tweets, hashtag and URL occurrences and distinct lower-cased tags."""
    tweets = tweets_with_entities(spark, data_dir, F.col("user.id_str").alias("user_id_str"))
    return ent.user_entity_counts(tweets)


USER_ENTITY_COUNTS_SQL = f"""WITH {EXTRACTED_SQL},
per_user AS (SELECT user_id_str, CAST(count(*) AS BIGINT) AS tweets,
                    CAST(sum(len(hashtags)) AS BIGINT) AS hashtags,
                    CAST(sum(len(urls)) AS BIGINT) AS urls
             FROM extracted GROUP BY user_id_str),
tags AS (SELECT user_id_str, CAST(count(DISTINCT lower(t)) AS BIGINT) AS distinct_tags
         FROM extracted, unnest(hashtags) AS u(t) GROUP BY user_id_str)
SELECT p.user_id_str, tweets, hashtags, urls, coalesce(distinct_tags, 0) AS distinct_tags
FROM per_user p LEFT JOIN tags t ON p.user_id_str IS NOT DISTINCT FROM t.user_id_str"""
