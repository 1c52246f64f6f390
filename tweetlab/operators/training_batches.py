"""Encoded, padded batches of labelled texts for training outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlab.functions.hashing import seeded_hash
from tweetlab.functions.labels import encode_label
from tweetlab.operators.ranking import with_row_index
from tweetlab.operators.vocab import PAD_ID, encode_tokens


def training_batches(rows: DataFrame, vocabulary: DataFrame, workers: int = 2, size: int = 64) -> DataFrame:
    """``split, worker, batch_no`` and the lists ``ids, token_ids, lengths, label_ids`` of every batch.

    ``rows`` has ``id_str, cleaned_text, sentiment_label, split``. Each split is shuffled by a seeded
    hash of the id and dealt to the workers in turn, so they get equally many rows, and the same
    ones in every run. Texts are padded with 0 to the longest of their batch, never cut.
    """
    order = ["split", "_h", "id_str"]
    placed = with_row_index(rows.select("id_str", "cleaned_text", "sentiment_label", "split", seeded_hash("id_str").alias("_h")),
                            order, "_place")
    starts = placed.groupBy("split").agg(F.min("_place").alias("_start"))
    placed = placed.join(F.broadcast(starts), "split").withColumn("_r", F.col("_place") - F.col("_start"))
    encoded = encode_tokens(placed, vocabulary, keep=("id_str", "sentiment_label", "split", "_r"))
    q = F.floor(F.col("_r") / workers)
    row = F.struct(q.alias("q"), F.col("id_str").alias("id"), "token_ids", "length", encode_label("sentiment_label").alias("label_id"))
    batches = encoded.groupBy("split", F.pmod("_r", F.lit(workers)).cast("int").alias("worker"),
                              F.floor(q / size).cast("long").alias("batch_no")).agg(
        F.array_sort(F.collect_list(row)).alias("rows"), F.max("length").alias("width"))
    padded = F.transform("rows", lambda r: F.concat(r["token_ids"], F.array_repeat(F.lit(PAD_ID), F.col("width") - r["length"])))
    return batches.select("split", "worker", "batch_no", F.col("rows.id").alias("ids"), padded.alias("token_ids"),
                          F.col("rows.length").alias("lengths"), F.col("rows.label_id").alias("label_ids"))
