"""Aggregates over array columns, evaluated inside one row (no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def array_sum(values: Column, dtype: DataType) -> Column:
    """Sum of the non-null elements; null when there are none (like SQL SUM)."""
    present = F.filter(values, lambda v: v.isNotNull())
    total = F.aggregate(present, F.lit(0).cast(dtype), lambda acc, v: (acc + v).cast(dtype))
    return F.when(F.size(present) > 0, total)


def array_count(flags: Column) -> Column:
    """Number of true elements."""
    return F.size(F.filter(flags, lambda v: F.coalesce(v, F.lit(False))))
