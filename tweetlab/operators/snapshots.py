"""Current-state tables kept by merging newer versions of keyed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_FIELDS = ("full_text", "retweet_count", "favorite_count")


def tweet_snapshot_upsert(updates: DataFrame, current: DataFrame | None = None,
                          fields: tuple[str, ...] = SNAPSHOT_FIELDS) -> DataFrame:
    """Merge re-collected tweets into the current-state table, keyed by ``id_str``.

    The newest ``collected_at`` wins and ``versions`` counts the distinct collection
    times seen. An update older than (or as old as) the current row is ignored, so
    re-applying the same input leaves the table unchanged, and batches applied in
    collection order give the same table as one merge of everything. Rows with equal
    id and time are copies, so any of them may represent the version.
    """
    versions = (updates.groupBy("id_str", "collected_at")
                .agg(*[F.first(f).alias(f) for f in fields]))
    if current is not None:
        known = current.select("id_str", F.col("collected_at").alias("_current_at"))
        versions = (versions.join(known, "id_str", "left")
                    .filter(F.col("_current_at").isNull() | (F.col("collected_at") > F.col("_current_at")))
                    .drop("_current_at"))
    latest = versions.groupBy("id_str").agg(
        F.max(F.struct("collected_at", *fields)).alias("_l"),
        F.count(F.lit(1)).alias("_new"))
    merged = latest.select("id_str", "_l.collected_at", *[f"_l.{f}" for f in fields],
                           F.col("_new").cast("long").alias("versions"))
    if current is None:
        return merged
    cur = current.select("id_str", "collected_at", *fields, "versions")
    changed = merged.join(cur.select("id_str", F.col("versions").alias("_old")), "id_str", "left")
    changed = changed.select("id_str", "collected_at", *fields,
                             (F.col("versions") + F.coalesce("_old", F.lit(0))).cast("long").alias("versions"))
    untouched = cur.join(merged.select("id_str"), "id_str", "left_anti")
    return untouched.unionByName(changed)
