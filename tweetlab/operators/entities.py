"""Hashtag and URL extraction and counting over the nested tweet table.

The tweet table carries ``entities.hashtags[].text`` and ``entities.urls[].expanded_url``.
Every operator here works on the two string arrays produced by
:func:`extract_entities`, so a null ``entities``, a null list or a null item simply
contributes nothing. Counting explodes the arrays and groups by term; Spark's partial
(map-side) aggregation collapses hot terms, such as one account's repeated tag,
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlab.functions.text import WORD, WS

HASHTAG, URL = "hashtag", "url"


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def _non_null(arr: Column) -> Column:
    return F.coalesce(F.filter(arr, lambda x: x.isNotNull()), empty_strings())


def hashtag_texts(entities: Column | str = "entities") -> Column:
    e = F.col(entities) if isinstance(entities, str) else entities
    return _non_null(e.getField("hashtags").getField("text"))


def url_texts(entities: Column | str = "entities") -> Column:
    e = F.col(entities) if isinstance(entities, str) else entities
    return _non_null(e.getField("urls").getField("expanded_url"))


def with_entities(df: DataFrame, entities: str = "entities") -> DataFrame:
    """Add ``hashtags`` and ``urls``: entity texts in list order, case and repeats kept."""
    return df.withColumn("hashtags", hashtag_texts(entities)).withColumn("urls", url_texts(entities))


def extract_entities(tweets: DataFrame) -> DataFrame:
    """``id_str, hashtags, urls`` for every tweet row."""
    return tweets.select("id_str", hashtag_texts().alias("hashtags"), url_texts().alias("urls"))


def filter_entity_tweets(df: DataFrame, require: str = "both") -> DataFrame:
    """Keep rows with a hashtag and a URL (``both``) or with either (``either``)."""
    has_tag, has_url = F.size("hashtags") > 0, F.size("urls") > 0
    if require == "both":
        return df.filter(has_tag & has_url)
    if require == "either":
        return df.filter(has_tag | has_url)
    raise ValueError(f"require must be 'both' or 'either', not {require!r}")


def fill_empty_entities(df: DataFrame, fill: str = "0",
                        columns: tuple[str, ...] = ("hashtags", "urls")) -> DataFrame:
    """Replace each empty list with the one-item list ``[fill]``."""
    for c in columns:
        df = df.withColumn(c, F.when(F.size(c) == 0, F.array(F.lit(fill))).otherwise(F.col(c)))
    return df


def _tagged(arr: Column, kind: str) -> Column:
    return F.transform(arr, lambda x, i: F.struct(F.lit(kind).alias("kind"), (i + 1).alias("pos"),
                                                  x.alias("term")))


def explode_entities(df: DataFrame, keep: tuple[str, ...] = ("id_str",)) -> DataFrame:
    """One row per occurrence: ``kind``, 1-based ``pos`` within its kind, ``term``.

    Hashtags come before URLs within a tweet; one generator pass over each row.
    """
    both = F.concat(_tagged(F.col("hashtags"), HASHTAG), _tagged(F.col("urls"), URL))
    return df.select(*keep, F.inline(both))


def lowered_terms(lower_urls: bool = True) -> Column:
    """Hashtags and URLs as one array, lower-cased by the Unicode default mapping."""
    tags = F.transform("hashtags", F.lower)
    urls = F.transform("urls", F.lower) if lower_urls else F.col("urls")
    return F.concat(tags, urls)


def count_entities(df: DataFrame, lower_urls: bool = True) -> DataFrame:
    """``term, count`` over hashtags and URLs in one key space."""
    terms = df.select(F.explode(lowered_terms(lower_urls)).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def count_entities_by_kind(df: DataFrame) -> DataFrame:
    """``kind, term, count``: hashtags and URLs counted apart, each lower-cased."""
    exploded = explode_entities(df, keep=())
    return (exploded.select("kind", F.lower("term").alias("term"))
            .groupBy("kind", "term").agg(F.count(F.lit(1)).alias("count")))


def top_terms(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms, ties broken by term bytes; ``rank`` from 1."""
    top = counts.orderBy(F.desc("count"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "count")


def top_terms_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most frequent terms within each ``group`` value.

    The filter on ``row_number`` lets Spark insert a partial per-group limit before
    the shuffle, so each group's ranking only sees ``k`` rows per input partition.
    """
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(group, "rank", "term", "count")


def entity_histogram(df: DataFrame, bins: int | None = None) -> DataFrame:
    """``kind, n_entities, tweets``: how many rows carry each number of tags or URLs.

    With ``bins``, counts are grouped instead into that many equal-width bins per kind
    between the kind's smallest and largest count (``n_entities`` is then the 1-based
    bin); the range comes from one small aggregate.
    """
    per_kind = F.array(
        F.struct(F.lit(HASHTAG).alias("kind"), F.size("hashtags").cast("int").alias("n_entities")),
        F.struct(F.lit(URL).alias("kind"), F.size("urls").cast("int").alias("n_entities")),
    )
    sizes = df.select(F.inline(per_kind))
    if bins is None:
        return sizes.groupBy("kind", "n_entities").agg(F.count(F.lit(1)).alias("tweets"))
    ranges = sizes.groupBy("kind").agg(F.min("n_entities").alias("lo"), F.max("n_entities").alias("hi"))
    bucket = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.width_bucket("n_entities", "lo", "hi", F.lit(bins)), F.lit(bins)))
    return (sizes.join(F.broadcast(ranges), "kind")
            .select("kind", bucket.cast("int").alias("n_entities"))
            .groupBy("kind", "n_entities").agg(F.count(F.lit(1)).alias("tweets")))


def user_entity_counts(df: DataFrame, user_col: str = "user_id_str") -> DataFrame:
    """Per author: rows, hashtag and URL occurrences, and distinct lower-cased tags.

    One aggregation: each tweet contributes a row with its totals and one row per
    lower-cased tag, so the distinct count and the sums share a single shuffle and
    the partial aggregation absorbs an account that posts a large share of rows.
    """
    totals = F.struct(F.lit(None).cast("string").alias("tag"), F.lit(1).alias("t"),
                      F.size("hashtags").alias("h"), F.size("urls").alias("u"))
    tags = F.transform("hashtags", lambda x: F.struct(F.lower(x).alias("tag"), F.lit(0).alias("t"),
                                                      F.lit(0).alias("h"), F.lit(0).alias("u")))
    rows = df.select(user_col, F.inline(F.concat(F.array(totals), tags)))
    return rows.groupBy(user_col).agg(
        F.sum("t").cast("long").alias("tweets"),
        F.sum("h").cast("long").alias("hashtags"),
        F.sum("u").cast("long").alias("urls"),
        F.countDistinct("tag").alias("distinct_tags"),
    )


# Patterns for finding entities in the text itself: a lower-case http:// or https://
# link runs to the next white space; a tag is # plus word characters, not preceded by
# a word character or an ampersand (so HTML entities such as &#39; are not tags).
TEXT_URL_PATTERN = rf"https?://[^{WS}]+"
TEXT_HASHTAG_PATTERN = rf"(?<![{WORD}&])#([{WORD}]+)"


def entities_from_text(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    """``id_str, hashtags, urls`` found in the message text; links are removed first."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    urls = F.regexp_extract_all(text, F.lit(TEXT_URL_PATTERN), 0)
    rest = F.regexp_replace(text, TEXT_URL_PATTERN, "")
    tags = F.regexp_extract_all(rest, F.lit(TEXT_HASHTAG_PATTERN), 1)
    return df.select("id_str", tags.alias("hashtags"), urls.alias("urls"))
