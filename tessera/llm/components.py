"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has columns ``a`` and ``b``.  Alternating star contraction: every node hangs
    its larger neighbours, then its smaller ones, under the smallest node it sees, until
    nothing moves.  The rounds grow with the logarithm of the longest path, each one reads
    and writes at most the links, and no node's neighbours are gathered in one place.
    """
    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = (both.join(least(both).withColumn("m", F.least("a", "m")), "a").filter("b > a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = hung.join(least(hung), "a")
        edges = stored(lowest.select("a", F.col("m").alias("b"))
                       .unionByName(lowest.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
