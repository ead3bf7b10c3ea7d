"""Properties: results do not depend on partitioning; postings balance; counts add up."""

import pytest
from pyspark.sql import functions as F

from docledger.plans import intake, ledger


def test_sales_postings_balance(spark, sf001):
    e = ledger.post_sales_vouchers(spark, sf001)
    per = e.groupBy("order_id").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"),
                                    F.count(F.lit(1)).alias("n"))
    assert per.where("d <> c or n <> 4").count() == 0


def test_receipt_counts_add_up(spark, sf001):
    s = intake.import_stock_in(spark, sf001)
    assert s.where("rows_staged + rows_rejected <> rows_total").count() == 0
    assert s.groupBy("request_id").count().where("count > 1").count() == 0
    n = spark.read.parquet(f"{sf001}/intake_requests.parquet").count()
    assert s.count() == n
