"""What labels say about topics, which topics go together, and which tweets still wait for a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlab.functions.labels import CLASSES, is_error_label
from tweetlab.functions.text import clean_text
from tweetlab.operators.corpus import MIN_LENGTH
from tweetlab.operators.entities import hashtag_texts
from tweetlab.operators.labels import label_upsert
from tweetlab.operators.parallel import spread
from tweetlab.operators.skew import join_facts
from tweetlab.session import materialised
from tweetlab.streaming.jobs import posted_at

_DAY_SECONDS = 86_400


def daily_hashtag_sentiment(tweets: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled tweets per UTC posting day and lower-cased hashtag, by class, with the net sentiment.

    A tweet counts as last collected and once for each of its tags. Tweets without a usable
    label or a readable posting time count nowhere.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(posted_at()) / _DAY_SECONDS).cast("int"))
    tags = F.array_distinct(F.transform(hashtag_texts(), F.lower))
    last = (tweets.select("id_str", F.struct("collected_at", day.alias("day"), tags.alias("tags")).alias("row"))
            .groupBy("id_str").agg(F.max("row").alias("row")).filter("row.day IS NOT NULL AND size(row.tags) > 0"))
    tagged = (last.join(label_upsert(labels).select("id_str", "sentiment_label"), "id_str")
              .select("row.day", F.explode("row.tags").alias("hashtag"), "sentiment_label"))
    by_class = [F.count_if(F.col("sentiment_label") == c).alias(c.lower()) for c in CLASSES]
    counted = tagged.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("tweets"), *by_class)
    return counted.withColumn("net_sentiment", (F.col("positive") - F.col("negative")) / F.col("tweets"))


def labelling_backlog(tweets: DataFrame, labels: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``id_str, cleaned_text, failures`` of tweets long enough to label that have no usable label.

    A tweet's text is the one last collected; ``failures`` counts the labellings that gave none.
    """
    last = (spread(tweets.select("id_str", "collected_at", "full_text"))
            .select("id_str", F.struct("collected_at", clean_text("full_text").alias("cleaned_text")).alias("row"))
            .groupBy("id_str").agg(F.max("row").alias("row"))
            .select("id_str", "row.cleaned_text").filter(F.length("cleaned_text") > min_length))
    usable = F.coalesce(~is_error_label("sentiment_label"), F.lit(False))
    tried = labels.groupBy("id_str").agg(F.count(F.lit(1)).alias("failures"), F.max(usable).alias("usable"))
    return (last.join(tried, "id_str", "left").filter(~F.coalesce("usable", F.lit(False)))
            .select("id_str", "cleaned_text", F.coalesce("failures", F.lit(0).cast("long")).alias("failures")))


def related_hashtags(tweets: DataFrame) -> DataFrame:
    """How often two lower-cased hashtags share a tweet, and how that compares with chance.

    One row per pair that meets: ``hashtag_a`` (the smaller by bytes), ``hashtag_b``, the ``tweets``
    with both, ``tweets_a`` and ``tweets_b`` with each, and ``lift``, above 1 where they meet more
    often than independent tags would. A tweet counts once, as last collected.

    Pairs are counted before they are shuffled. A tag that meets very many others has many rows
    here, so its count is sent to them.
    """
    tags = F.array_sort(F.array_distinct(F.transform(hashtag_texts(), F.lower)))
    tagged = materialised(tweets.select("id_str", F.struct("collected_at", tags.alias("tags")).alias("row"))
                          .groupBy("id_str").agg(F.max("row")["tags"].alias("tags")).filter(F.size("tags") > 0)
                          .select("tags"), "tags")
    n = tagged.count()
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = materialised(tagged.select("tags", F.posexplode("tags").alias("at", "hashtag_a"))
                         .select("hashtag_a", F.explode(later).alias("hashtag_b"))
                         .groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("tweets")), "pairs")
    counts = materialised(tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n")), "tag-counts")
    for side in ("a", "b"):
        facts = pairs.groupBy(F.col(f"hashtag_{side}").alias("tag")).agg(F.count(F.lit(1)).alias("_pairs")).join(counts, "tag")
        facts = materialised(facts.select(F.col("tag").alias(f"hashtag_{side}"), "_pairs", F.col("n").alias(f"tweets_{side}")), "facts")
        pairs = join_facts(pairs, facts, [f"hashtag_{side}"], "_pairs").drop("_pairs")
    lift = F.col("tweets") * F.lit(float(n)) / (F.col("tweets_a").cast("double") * F.col("tweets_b"))
    return pairs.select("hashtag_a", "hashtag_b", "tweets", "tweets_a", "tweets_b", lift.alias("lift"))
