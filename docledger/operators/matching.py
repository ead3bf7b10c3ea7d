"""Match two sets of rows one to one where a row may fit several others.

Rows that are alike in key and day fit the same others. So everything is worked
out on counts of alike rows, and no pairs are formed, however many rows share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHED, AMBIGUOUS, OPEN = "matched", "ambiguous", "open"


def _alike(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))


def _with_fits(own: DataFrame, other: DataFrame, keys: list[str], first: int, last: int) -> DataFrame:
    """Groups of alike rows with the number of rows they fit, and the id of one of these."""
    shifts = F.explode(F.sequence(F.lit(first), F.lit(last)))
    reached = other.select(*keys, "day", "n", F.col("id").alias("other"), shifts.alias("shift")) \
        .groupBy(*keys, F.date_add("day", F.col("shift")).alias("day")) \
        .agg(F.sum("n").alias("fits"), F.min("other").alias("other"))
    return own.join(reached, [*keys, "day"])


def match_within_days(left: DataFrame, right: DataFrame, keys: list[str], max_days: int) -> DataFrame:
    """Pair rows that are equal in ``keys`` and fit nothing else; report all others on their own.

    Both sides have ``id``, ``day`` and the keys. A left row fits a right one that is 0 to
    ``max_days`` days later. A row is ``ambiguous`` if it fits any but can't be paired, else
    ``open``. Rows without a day or a key fit nothing. Ids have to be unique on their side.
    Returns left_id, right_id, outcome and fits.
    """
    left_groups, right_groups = _alike(left, keys), _alike(right, keys)
    left_fits = _with_fits(left_groups, right_groups, keys, -max_days, 0)
    right_fits = _with_fits(right_groups, left_groups, keys, 0, max_days)
    # a row that fits one other, which itself fits one: these two belong together
    pairs = left_fits.where("fits = 1").select(F.col("id").alias("left_id"), F.col("other").alias("right_id")) \
        .join(right_fits.where("fits = 1").select(F.col("id").alias("right_id"), F.col("other").alias("left_id")),
              ["left_id", "right_id"])

    def alone(rows: DataFrame, groups: DataFrame, name: str) -> DataFrame:
        fits = F.coalesce("fits", F.lit(0)).cast("long")
        return rows.join(groups.select(*keys, "day", "fits"), [*keys, "day"], "left") \
            .select(F.col("id").alias(name), fits.alias("fits")).join(pairs.select(name), name, "left_anti") \
            .withColumn("outcome", F.when(F.col("fits") > 0, AMBIGUOUS).otherwise(OPEN))

    return pairs.select("left_id", "right_id", F.lit(MATCHED).alias("outcome"), F.lit(1).cast("long").alias("fits")) \
        .unionByName(alone(left, left_fits, "left_id"), allowMissingColumns=True) \
        .unionByName(alone(right, right_fits, "right_id"), allowMissingColumns=True)
