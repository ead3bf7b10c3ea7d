"""Where costly expressions are computed, and in how many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Session setting: partitions to parse documents in, for tables stored in fewer row groups than cores.
PARSE_PARTITIONS = "spark.docledger.parse.partitions"


def fenced(col: Column) -> Column:
    """``col`` itself, computed once in the projection that defines it.

    Catalyst pushes a filter through a projection by inlining the aliased
    expression. A filter on a parsed document, or the not-empty filter it
    infers for ``explode``, would then parse the same text again below, once
    per such filter. No filter is pushed through a projection holding a
    non-deterministic expression, so the value is wrapped in a partition-id
    test that is always true and costs one comparison per row.
    """
    return F.when(F.spark_partition_id() >= 0, col)


def spread(df: DataFrame, payload: str) -> DataFrame:
    """Deal documents to as many tasks as ``spark.docledger.parse.partitions`` says, if it is set.

    Without it documents are parsed in the scan's own tasks, which suits tables
    of many row groups. Catalyst pushes filters on parsed content below a
    repartition, where they would parse every document in the scan's tasks
    again; ``payload`` is fenced to keep them above.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if not partitions:
        return df
    return df.repartition(int(partitions)).withColumn(payload, fenced(F.col(payload)))
