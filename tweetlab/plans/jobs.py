"""Whole counting jobs over the tweet table: word counts, the entity listing, running totals.

Outputs are written under a fresh folder of the session's shared work folder; each
job returns what it wrote, read back, so the result and the files cannot disagree.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.functions.text import LINE_DELIMITERS, tokenize
from tweetlab.operators import counts as cnt
from tweetlab.operators import entities as ent
from tweetlab.operators import profile
from tweetlab.operators.ranking import with_row_index
from tweetlab.plans.entities import ENTITY_COUNTS_SQL, tweets_with_entities
from tweetlab.plans.ingest import COUNT_LINES, COUNT_MERGE_JOB_SQL
from tweetlab.session import new_work_dir, state_dir
from tweetlab.sources import counts as count_io
from tweetlab.sources import versioned
from tweetlab.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

TWEETS = "raw_tweets"
HASHTAGS_HEADER, URLS_HEADER = "Hashtags:", "URLs:"


def line_word_count(tweets: DataFrame, out_dir: str, text_col: str = "full_text") -> DataFrame:
    """Word count on the five line delimiters, written as sorted ``term<TAB>count`` lines."""
    counts = cnt.word_count(tweets, text_col, delimiters=LINE_DELIMITERS)
    return count_io.write_counts(counts, out_dir)


def line_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic word count of the message texts; refuses an existing output folder."""
    tweets = read_table(spark, data_dir, TWEETS).select("full_text")
    return line_word_count(tweets, new_work_dir(spark, "line-word-count"))


def entity_listing_lines(kept: DataFrame) -> DataFrame:
    """``line_no, line``: the header, every hashtag, a blank line, the header, every URL.

    Tweets are ordered by ``id_str`` (copies of a tweet adjacent), items in list
    order. Line numbers come from a distributed row index, not a single-task window.
    """
    rows = kept.withColumn("_copy", F.monotonically_increasing_id())
    tie = [c for c in ("collected_at",) if c in kept.columns]
    tags = rows.select(F.lit(0).alias("_section"), "id_str", *tie, "_copy",
                       F.posexplode("hashtags").alias("_pos", "line"))
    urls = rows.select(F.lit(1).alias("_section"), "id_str", *tie, "_copy",
                       F.posexplode("urls").alias("_pos", "line"))
    indexed = with_row_index(tags.unionByName(urls), ["_section", "id_str", *tie, "_copy", "_pos"], "_i")
    n_tags = indexed.filter(F.col("_section") == 0).count()
    body = indexed.select((F.col("_i") + F.when(F.col("_section") == 0, 2).otherwise(4))
                          .cast("long").alias("line_no"), "line")
    spark = kept.sparkSession
    headers = spark.createDataFrame(
        [(1, HASHTAGS_HEADER), (n_tags + 2, ""), (n_tags + 3, URLS_HEADER)], "line_no long, line string")
    return headers.unionByName(body)


def write_listing(lines: DataFrame, path: str) -> None:
    """Write the listing as text, in line order.

    The sort range-partitions the lines; the part files, taken in name order, are
    the listing. Writing through one task would not scale with the data.
    """
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)


def entity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text listing of hashtags then URLs of tweets having both, by line number."""
    kept = ent.filter_entity_tweets(tweets_with_entities(spark, data_dir, "collected_at"), "both")
    lines = entity_listing_lines(kept)
    out = new_work_dir(spark, "entity-listing")
    write_listing(lines, out)
    return lines


def entity_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, drop sparse columns, keep tweets with both kinds, write and word-count the listing."""
    tweets = read_table(spark, data_dir, TWEETS)
    narrowed, kept_cols = profile.drop_sparse_columns(tweets)
    names = [r.column_name for r in kept_cols.collect()]
    if "entities" not in names:
        raise ValueError("the entities column was dropped as sparse")
    extra = [c for c in ("collected_at",) if c in names]
    kept = ent.filter_entity_tweets(
        narrowed.select("id_str", *extra, ent.hashtag_texts().alias("hashtags"),
                        ent.url_texts().alias("urls")), "both")
    out = new_work_dir(spark, "entity-listing-job")
    write_listing(entity_listing_lines(kept), f"{out}/listing")
    written = spark.read.text(f"{out}/listing")
    counts = written.select(F.explode(tokenize("value")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("count"))
    return count_io.write_counts(counts, f"{out}/counts")


ENTITY_LISTING_JOB_SQL = """
WITH ex AS (
  SELECT coalesce(list_filter(list_transform(entities.hashtags, lambda h: h.text),
                              lambda x: x IS NOT NULL), []::VARCHAR[]) AS hashtags,
         coalesce(list_filter(list_transform(entities.urls, lambda u: u.expanded_url),
                              lambda x: x IS NOT NULL), []::VARCHAR[]) AS urls
  FROM raw_tweets),
kept AS (SELECT * FROM ex WHERE len(hashtags) > 0 AND len(urls) > 0),
lines AS (SELECT unnest(hashtags) AS line FROM kept UNION ALL SELECT unnest(urls) FROM kept
          UNION ALL SELECT 'Hashtags:' WHERE (SELECT count(*) FROM kept) > 0
          UNION ALL SELECT 'URLs:' WHERE (SELECT count(*) FROM kept) > 0)
SELECT term, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^\\t-\\r\\x1c-\\x1f\\x85\\p{Z}]+')) AS term FROM lines)
GROUP BY term ORDER BY term"""


def apply_collection(state: str, collection_id: str, added: DataFrame, before: DataFrame) -> DataFrame:
    """Add a collection's counts to the running totals in the folder ``state``, exactly once.

    Returns ``term, previous, added, total``. The first collection is added to the counts
    ``before``, each later one to the totals that the one before it left. The update and its
    sorted text are written first and the ledger entry that names them last: a run that stops
    halfway has changed nothing, and a collection in the ledger returns what was recorded.
    """
    spark = added.sparkSession
    ledger = versioned.read_versions(spark, f"{state}/applied")
    applied = {} if ledger is None else {r.collection_id: r.folder for r in ledger.orderBy("step").collect()}
    if collection_id in applied:
        log.info("collection %s already applied; totals unchanged", collection_id)
        return spark.read.parquet(f"{applied[collection_id]}/update")
    if applied:
        last = list(applied.values())[-1]
        before = spark.read.parquet(f"{last}/update").select("term", F.col("total").alias("count"))
    folder = f"{state}/updates/{uuid.uuid4().hex}"
    cnt.running_totals(before, added).write.parquet(f"{folder}/update")
    update = spark.read.parquet(f"{folder}/update")
    count_io.write_counts(update.select("term", F.col("total").alias("count")), f"{folder}/totals")
    entry = spark.createDataFrame([(len(applied), collection_id, folder)], "step int, collection_id string, folder string")
    versioned.write_next(entry.coalesce(1), f"{state}/applied")
    return update


def running_count_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier count files plus this collection's entity counts, applied once to totals that last."""
    good, _ = count_io.read_counts_lenient(
        count_io.read_count_lines(spark, table_path(data_dir, COUNT_LINES)))
    added = ent.count_entities(tweets_with_entities(spark, data_dir))
    return apply_collection(state_dir(spark, "running-counts"), table_path(data_dir, TWEETS), added, cnt.merge_counts(good))


RUNNING_COUNT_UPDATE_SQL = f"""WITH prev AS ({COUNT_MERGE_JOB_SQL}), added AS ({ENTITY_COUNTS_SQL})
SELECT coalesce(p.term, a.term) AS term, CAST(coalesce(p.count, 0) AS BIGINT) AS previous,
       CAST(coalesce(a.count, 0) AS BIGINT) AS added,
       CAST(coalesce(p.count, 0) + coalesce(a.count, 0) AS BIGINT) AS total
FROM prev p FULL OUTER JOIN added a ON p.term = a.term"""
