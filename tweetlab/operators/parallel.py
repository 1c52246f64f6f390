"""Spreading CPU-heavy row work over the cluster when the input has few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer splits.

    A small table stored as one Parquet row group scans as one task, so per-row
    regex or JSON work would run on one core. Large inputs already have many more
    splits than cores, and then this returns ``df`` unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def compute_once(df: DataFrame) -> DataFrame:
    """Pin ``df``'s derived columns so later filters use them rather than recompute them.

    Catalyst pushes a filter below the projection that computes the columns it
    tests, substituting the whole expression; for a costly one (a regex chain, a
    JSON parse) the work is then done twice, and it can also move below a
    repartition onto the scan's few tasks. Columns produced by a generator are not
    substituted, so re-emitting the row through ``inline`` of a one-row array keeps
    every later filter above the point where the columns are computed.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
