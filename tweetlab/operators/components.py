"""Connected components of a large undirected graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlab.operators.skew import join_facts
from tweetlab.session import materialised


def _stars(edges: DataFrame, inner: bool) -> DataFrame:
    """Hang each node's larger (or, if ``inner``, smaller) neighbours on its smallest one.

    The smallest neighbour of every node is found by partial aggregation and joined back, so
    no node's neighbour list is gathered, however many links it has.
    """
    both = edges if inner else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialised(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"), F.count(F.lit(1)).alias("n")),
                         "roots")
    hung = join_facts(both, least, ["a"], "n").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not inner:
        hung = hung.filter("a > b")
    return hung.union(least.select("a", F.col("root").alias("b"))).filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``a, b`` links.

    A component's smallest node is in the result as well. Links may repeat, come in either
    direction or join a node to itself; nodes are of any one ordered type. Each round writes
    its links to the shared work folder, and rounds go on until nothing changes, about
    the logarithm of the longest path.
    """
    now = materialised(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
    state = None
    while True:
        now = materialised(_stars(materialised(_stars(now, inner=False), "links"), inner=True), "links")
        after = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
