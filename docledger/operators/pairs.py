"""All pairs within groups, of which some may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a group that are paired in one task, about.
BLOCK = 500


def in_blocks(members: DataFrame, group: str, item: list[str], block: int = BLOCK) -> DataFrame:
    """Add ``_blocks``, into how many blocks the member's group is cut, and ``_block``, its own."""
    large = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block) \
        .select(F.col(group).alias("_large"), F.ceil(F.col("_n") / block).cast("int").alias("_blocks"))
    return members.join(large, F.col(group) == F.col("_large"), "left").drop("_large") \
        .withColumn("_blocks", F.coalesce("_blocks", F.lit(1))) \
        .withColumn("_block", F.pmod(F.xxhash64(*item), F.col("_blocks")).cast("int"))


def pairs_within(members: DataFrame, group: str, item: list[str], block: int = BLOCK) -> DataFrame:
    """Each pair of different members of a group once: ``group``, and structs ``a`` < ``b`` of ``item``.

    ``members`` holds no row twice. Two blocks of a group meet under a key of
    their own, so no task forms more than the pairs of two blocks for one key.
    """
    own = F.col("_block")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))).alias("_met")
    sides = in_blocks(members, group, item, block).select(group, "_block", F.struct(*item).alias("_item"), met)
    a = sides.select(group, "_met", F.col("_block").alias("_of_a"), F.col("_item").alias("a"))
    b = sides.select(group, "_met", F.col("_block").alias("_of_b"), F.col("_item").alias("b"))
    return a.join(b, [group, "_met"]) \
        .where((F.col("a") < F.col("b"))
               & ((F.col("_of_a") != F.col("_of_b")) | (F.col("_met.low") == F.col("_met.high")))) \
        .select(group, "a", "b")
