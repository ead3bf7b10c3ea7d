"""Plan shape: each received document is parsed once per job, whatever filters follow;
the helpers that ensure it keep values and rows unchanged."""

import pytest
from pyspark.sql import functions as F

from docledger.operators.sizing import fenced
from docledger.plans import intake, lookups
from docledger.session import materialized


def parses(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


def test_import_bodies_parsed_once(spark, sf001):
    # the body is wrapped in brackets and parsed a single time
    assert parses(intake.batch_duplicate_rows(spark, sf001)) == 1
    assert parses(intake.import_stock_in(spark, sf001)) == 1


def test_bill_numbers_normalised_once_per_side(spark, sf001):
    # one Python normalisation for the unanswered lookups, one for the bills
    plan = lookups.suggest_bill_numbers(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2


def test_fenced_keeps_every_value(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "id int, s string").repartition(3)
    got = df.select("id", fenced(F.col("s")).alias("s"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [(1, "a"), (2, None), (3, "")]


def test_materialized_reads_back_the_same_rows_from_storage(spark):
    df = spark.range(50).withColumn("x", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id")))
    stored = materialized(df)
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, df.collect()), key=lambda r: r[0])
    # the stored copy is a file scan: its lineage no longer reaches the source plan
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan and "parquet" in plan.lower()
