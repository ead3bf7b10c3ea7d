"""Running totals that stay parallel when one group holds most of the rows.

A plain ``sum() over (partition by g order by t)`` sends every row of a
group to one task. When a group is hot (a cash account posted by every
voucher, a customer with a third of the orders) that task becomes the
whole job. Here the first ordering column ``chunk`` (a day, say) splits the
group: totals per (group, chunk) are small and carry the offset of every
earlier chunk, and the running sum inside a chunk needs only that chunk's
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, group: list[str], chunk: str | list[str], order: list[str],
                value: Column, out: str, dtype) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows of the group up to this one.

    Rows are ordered by the ``chunk`` column(s) then ``order``; the order
    must be total within a group for the result to be deterministic, and
    the chunk columns must be a coarsening of that order.
    """
    chunks = [chunk] if isinstance(chunk, str) else list(chunk)
    v = "_rs_value"
    base = df.withColumn(v, value)
    per_chunk = base.groupBy(*group, *chunks).agg(F.sum(v).alias("_rs_chunk"))
    w_chunks = Window.partitionBy(*group).orderBy(*chunks) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.withColumn("_rs_before", F.coalesce(F.sum("_rs_chunk").over(w_chunks),
                                                            F.lit(0).cast(dtype))) \
        .drop("_rs_chunk")
    keys = group + chunks
    renamed = offsets.select(*[F.col(k).alias(f"_rs_{k}") for k in keys], "_rs_before")
    joined = base.join(renamed, [F.col(k).eqNullSafe(F.col(f"_rs_{k}")) for k in keys], "left")
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(out, (F.col("_rs_before") + F.sum(v).over(w_in)).cast(dtype)) \
        .drop(v, "_rs_before", *[f"_rs_{k}" for k in keys])
