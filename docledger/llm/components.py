"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.session import materialized


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Returns ``node`` and ``root`` (the component's smallest node)
    for every node but the roots themselves.

    Links are rewired until each node points to its root: first every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    That takes about as many passes as the logarithm of the longest chain. All
    steps are joins and partial aggregations, so a node with very many links is
    never gathered in one task. Each pass is stored, which cuts the lineage.
    """
    now = materialized(links.where("a != b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
                 .select("l.a", "l.b").where("a != b").distinct())
        now = materialized(small)
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
