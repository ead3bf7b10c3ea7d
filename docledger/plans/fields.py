"""What partners really send: the fields of all received documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.functions.text import strip_bom, trim_ws
from docledger.operators.fields import profile_fields
from docledger.operators.responses import split_documents
from docledger.operators.sizing import spread
from docledger.sources.tables import Tables


def _with_copies(table: DataFrame, key: str) -> DataFrame:
    """Add how often a row's key occurs. Only repeated keys are joined, so texts needn't be shuffled while those are few."""
    repeated = table.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("copies")).where("copies > 1")
    return (table.join(repeated, F.col(key) == F.col("_key"), "left").drop("_key")
            .withColumn("copies", F.coalesce("copies", F.lit(1))))


def wire_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every path and type of value in import requests, order responses and vouchers, with counts.

    It shows fields that a partner adds, drops or sends in another type.
    """
    t = Tables(spark, base_dir)
    requests = spread(t.intake_requests.select("body"), "body").select(
        F.lit("intake").alias("source"), F.lit(1).alias("copies"), F.col("body").alias("doc"))
    files = split_documents(_with_copies(t.order_responses.select("file_id", "content"), "file_id"))
    vouchers = spread(_with_copies(t.voucher_docs.select("voucher_id", "body"), "voucher_id"), "body")
    documents = (requests.unionByName(files.select(F.lit("response").alias("source"), "copies", "doc"))
                 .unionByName(vouchers.select(F.lit("voucher").alias("source"), "copies", F.col("body").alias("doc"))))
    return profile_fields(documents.withColumn("doc", trim_ws(strip_bom(F.col("doc")))))
