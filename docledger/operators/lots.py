"""First in, first out: which lot each taken quantity came from.

A take may only use lots that came in by the end of its own day. Laid end to end,
lots and takes are intervals on one axis of quantity. What a take can't get is
lost for good, so takes move back by the shortage so far: the largest excess, over
all earlier days, of what was wanted over what had come in. Matching is then a
merge of two rows of intervals. Every running figure is carried from day to day or
from stretch to stretch of the axis, so no product is served in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docledger.functions.decimals import MEASURE
from docledger.session import materialized

#: Lots and takes on a stretch of the axis, about.
STRETCH = 10_000


def _placed(rows: DataFrame, days: DataFrame, begin: str, order: list[str], kept: list[str] | None) -> DataFrame:
    """Where each row's quantity begins and ends, without any loss, and the ``kept`` columns (or all) as ``row``."""
    common, kept = ["product", "day", "pieces"], kept or rows.columns

    def field(name: str) -> Column:
        return F.col(name if name in common else f"row.{name}")

    others = [c for c in rows.columns if c not in common and c in [*order, *kept]]
    so_far = Window.partitionBy("product", "day").orderBy(*map(field, order)).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select(*common, F.struct(*others).alias("row")).join(days, ["product", "day"])
            .withColumn("end", (F.col(begin) + F.sum("pieces").over(so_far)).cast(MEASURE))
            .withColumn("begin", (F.col("end") - F.col("pieces")).cast(MEASURE))
            .withColumn("row", F.struct(*[field(c).alias(c) for c in kept])))


def first_in_first_out(lots: DataFrame, takes: DataFrame, lot_order: list[str], take_order: list[str],
                       lot_columns: list[str] | None = None, take_columns: list[str] | None = None) -> DataFrame:
    """Serve ``takes`` in order from ``lots``, the oldest first.

    Both have ``product``, ``day`` and positive ``pieces``; rows of a day are
    ordered by the given columns. Returns ``take`` and ``lot`` (structs of the
    rows' columns, or of those named) and the ``pieces`` that the take got from the
    lot. What no lot covers has a null ``lot``. Both inputs are read twice; store them
    if they are costly.
    """
    zero = F.lit(0).cast(MEASURE)
    days = (lots.select("product", "day", F.col("pieces").alias("came"), zero.alias("wanted"))
            .unionByName(takes.select("product", "day", zero.alias("came"), F.col("pieces").alias("wanted")))
            .groupBy("product", "day").agg(F.sum("came").alias("came"), F.sum("wanted").alias("wanted"), F.count("*").alias("n")))
    by_day = Window.partitionBy("product").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    all_days = Window.partitionBy("product")
    days = (days.withColumn("came_end", F.sum("came").over(by_day)).withColumn("wanted_end", F.sum("wanted").over(by_day))
            .select("product", "day", "came_end", (F.col("came_end") - F.col("came")).alias("came_begin"),
                    (F.col("wanted_end") - F.col("wanted")).alias("wanted_begin"),
                    F.greatest(zero, F.max(F.col("wanted_end") - F.col("came_end")).over(earlier)).alias("lost"),
                    (F.sum("came").over(all_days).cast("double") / F.ceil(F.sum("n").over(all_days) / STRETCH)).alias("stretch")))

    days = materialized(days)

    def found(end: str):
        """The axis up to ``end`` without what was lost."""
        return F.col(end) - F.greatest("lost", F.col(end) - F.col("came_end"))

    placed = materialized(_placed(takes, days, "wanted_begin", take_order, take_columns)
                          .select("product", F.col("row").alias("take"), "pieces", "stretch", found("begin").alias("at"), found("end").alias("end")))
    placed_lots = materialized(_placed(lots, days, "came_begin", lot_order, lot_columns)
                               .select("product", "stretch", F.col("begin").alias("at"), F.struct("end", F.col("row").alias("lot")).alias("lot")))
    marks = placed_lots.unionByName(placed.where(F.col("end") > F.col("at"))
                                    .select("product", "stretch", "at", F.struct("end", "take").alias("take")),
                                    allowMissingColumns=True) \
        .withColumn("part", F.floor(F.col("at").cast("double") / F.col("stretch")))
    before = Window.partitionBy("product").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.groupBy("product", "part").agg(F.max_by("lot", F.when(F.col("lot").isNotNull(), F.col("at"))).alias("l"),
                                                    F.max_by("take", F.when(F.col("take").isNotNull(), F.col("at"))).alias("t"))
               .select("product", "part", F.last("l", True).over(before).alias("open_lot"),
                       F.last("t", True).over(before).alias("open_take")))
    here = Window.partitionBy("product", "part").orderBy("at", F.col("lot").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    # A pair begins where its later half begins; where both begin at once, the first mark sees an ended take
    pairs = (marks.join(carried, ["product", "part"])
             .select("at", F.coalesce(F.last("lot", True).over(here), "open_lot").alias("l"),
                     F.coalesce(F.last("take", True).over(here), "open_take").alias("t"))
             .select("t.take", "l.lot", (F.least("l.end", "t.end") - F.col("at")).cast(MEASURE).alias("pieces"))
             .where("pieces > 0 AND take IS NOT NULL AND lot IS NOT NULL"))
    missing = placed.select("take", (F.col("pieces") - (F.col("end") - F.col("at"))).cast(MEASURE).alias("pieces"))
    return pairs.unionByName(missing.where("pieces > 0"), allowMissingColumns=True)
