"""One notice table over both envelope dialects: order responses and import receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docledger.operators import intake
from docledger.plans.intake import intake_run
from docledger.plans.responses import parsed_documents

NOTICE_COLUMNS = ["origin", "source_key", "list", "position", "notice_id", "text"]


def response_notices(parsed: DataFrame) -> DataFrame:
    """Messages, then errors, of each readable document, numbered from 1 per list.

    Both lists are tagged and joined into one array per document, so each
    document is read and exploded once.
    """
    env = F.col("env")

    def tagged(field: str, name: str):
        return F.transform(F.coalesce(env[field], F.array()),
                           lambda n, i: F.struct(F.lit(name).alias("list"),
                                                 (i + 1).alias("position"), n.alias("n")))

    key = F.concat_ws(":", F.col("file_id").cast("string"), F.col("doc_no").cast("string"))
    items = parsed.where("readable").select(
        key.alias("source_key"),
        F.explode(F.concat(tagged("Message", "message"), tagged("Error", "error"))).alias("t"))
    t = F.col("t")
    return items.select(
        F.lit("response").alias("origin"), "source_key", t["list"].alias("list"),
        t["position"].cast("int").alias("position"),
        t["n"]["ID"].cast("int").alias("notice_id"), t["n"]["Description"].alias("text")) \
        .distinct()


def receipt_notices(run: intake.IntakeRun) -> DataFrame:
    summary = intake.receipt_summary(run)
    items = intake.receipt_items(run.rows).unionByName(intake.refusal_items(summary))
    w = Window.partitionBy("request_id", "list").orderBy("row_no")
    return items.withColumn("position", F.row_number().over(w).cast("int")).select(
        F.lit("receipt").alias("origin"), F.col("request_id").cast("string").alias("source_key"),
        "list", "position", F.col("ID").cast("int").alias("notice_id"),
        F.col("Message").alias("text"))


def flatten_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and errors of received envelopes and of import receipts, tagged by origin."""
    return response_notices(parsed_documents(spark, base_dir)) \
        .unionByName(receipt_notices(intake_run(spark, base_dir))).select(*NOTICE_COLUMNS)
