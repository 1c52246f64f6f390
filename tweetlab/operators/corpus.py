"""Building the cleaned corpus: cleaning, length filter, cap or sample, batching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetlab.functions.hashing import DEFAULT_SEED, seeded_hash
from tweetlab.functions.text import clean_text
from tweetlab.operators.parallel import spread
from tweetlab.operators.ranking import with_row_index

log = logging.getLogger(__name__)

MIN_LENGTH = 20
DEFAULT_CAP = 1500


def with_cleaned_text(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    return df.withColumn("cleaned_text", clean_text(text_col))


def clean_tweets(tweets: DataFrame, min_length: int = MIN_LENGTH, text_col: str = "full_text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_str, cleaned_text`` of rows whose cleaned text is longer than ``min_length``.

    The length test runs on the cleaned value inside a generator (``inline`` of a
    filtered one-row array). A plain ``filter`` on the cleaned column would be pushed
    below the projection, so Catalyst would run the regex chain once more in the
    filter, and below the spreading repartition, onto the scan's few tasks.
    """
    row = F.struct(F.col("id_str"), clean_text(text_col).alias("cleaned_text"), *[F.col(k) for k in keep])
    kept = F.filter(F.array(row), lambda r: F.length(r["cleaned_text"]) > min_length)
    return spread(tweets.select("id_str", *keep, text_col)).select(F.inline(kept))


def cap_rows(df: DataFrame, n: int | None = DEFAULT_CAP) -> DataFrame:
    """The first ``n`` rows by ``id_str`` then ``cleaned_text``; ``None`` keeps all.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge of at
    most ``n`` rows per partition.
    """
    if n is None:
        return df
    return df.orderBy("id_str", "cleaned_text").limit(n)


def sample_rows(df: DataFrame, n: int = DEFAULT_CAP, seed: int = DEFAULT_SEED) -> DataFrame:
    """About ``n`` rows, kept when the seeded hash of ``id_str`` falls below ``n / N``.

    Repeats of a tweet share their hash and are kept or dropped together; the count
    ``N`` is the only action.
    """
    total = df.count()
    if total <= n:
        return df
    h = seeded_hash("id_str", seed).cast("decimal(38,0)")
    return df.filter(h * F.lit(total) < F.lit(n).cast("decimal(38,0)") * F.lit(1 << 32))


def assign_batches(df: DataFrame, size: int, order: tuple[str, ...] = ("id_str", "cleaned_text"),
                   batch_col: str = "batch_no", pos_col: str = "pos", buckets: int | None = None) -> DataFrame:
    """Number rows in ``order`` and cut them into batches of ``size``; the last may be short.

    Row numbers come from :func:`with_row_index`, which avoids a single-task window. Where no
    order over all rows is needed, ``buckets`` deals the rows over so many ``bucket`` numbers, by a
    hash of the ``order`` columns and evenly within repeats, and each bucket has batches of its own. That
    takes one shuffle; choose as many buckets as fit a task each.
    """
    if buckets:
        deal = F.pmod(F.xxhash64(*order, F.monotonically_increasing_id()), F.lit(buckets)).cast("int")
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(*order)) - 1
        indexed = df.withColumn("bucket", deal).withColumn("_r", place)
    else:
        indexed = with_row_index(df, list(order), "_r")
    return (indexed.withColumn(batch_col, F.floor(F.col("_r") / size).cast("long"))
            .withColumn(pos_col, (F.col("_r") % size).cast("int"))
            .drop("_r"))


def stage_counts(tweets: DataFrame, cap: int = DEFAULT_CAP, min_length: int = MIN_LENGTH,
                 text_col: str = "full_text", warn_below_pct: float = 50.0) -> DataFrame:
    """Rows surviving each preparation stage, counted in one pass over the table.

    Returns ``stage, step, rows, kept_pct, low``; logs a warning for each stage that
    keeps less than ``warn_below_pct`` percent of the read rows.
    """
    cleaned = clean_text(text_col)
    totals = spread(tweets.select(text_col)).select(cleaned.alias("c")).agg(
        F.count(F.lit(1)).alias("read"),
        F.count("c").alias("cleaned"),
        F.count_if(F.length("c") > min_length).alias("long_enough"),
    ).first()
    read = totals["read"]
    stages = [("read", read), ("cleaned", totals["cleaned"]),
              ("long_enough", totals["long_enough"]), ("capped", min(cap, totals["long_enough"]))]
    rows = []
    for step, (stage, n) in enumerate(stages, start=1):
        pct = 100.0 * n / read if read else None
        low = pct is not None and pct < warn_below_pct
        if low:
            log.warning("stage %s keeps %.1f%% of the rows read", stage, pct)
        rows.append((stage, step, int(n), pct, low))
    schema = "stage string, step int, rows bigint, kept_pct double, low boolean"
    return tweets.sparkSession.createDataFrame(rows, schema)
