"""Groups of items that are connected through values they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.session import materialized


def connected_items(members: DataFrame) -> DataFrame:
    """The first item of each item's group, for items that share a key with another.

    ``members`` has ``item`` and ``key``; items that hold the same key belong
    together, and so do all that a chain of keys connects. Returns ``item`` and
    ``first``. In each pass an item takes the smallest item known at any of its
    keys, then what that one knows itself, so chains shorten by half or more.
    Keys are only aggregated, never expanded into pairs. Passes are stored.
    """
    shared = members.groupBy("key").agg(F.min("item").alias("low"), F.max("item").alias("high")).where("low != high")
    members = materialized(members.select("item", "key").distinct().join(shared.select("key"), "key"))
    known = materialized(members.select("item", F.col("item").alias("first")).distinct())
    while True:
        low = members.join(known, "item").groupBy("key").agg(F.min("first").alias("low"))
        near = members.join(low, "key").groupBy("item").agg(F.min("low").alias("near"))
        beyond = known.select(F.col("item").alias("near"), F.col("first").alias("beyond"))
        found = materialized(near.join(beyond, "near").join(known, "item")
                             .select("item", F.least("near", "beyond").alias("first"),
                                     (F.least("near", "beyond") != F.col("first")).alias("changed")))
        if found.where("changed").isEmpty():
            return found.select("item", "first")
        known = found.select("item", "first")
