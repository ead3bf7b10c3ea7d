"""Load folders of archive files into line tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.operators import responses, vouchers
from docledger.operators.sizing import fenced
from docledger.plans.ledger import JOURNAL_COLUMNS
from docledger.sources.archives import archive_documents, trimmed


def _parsed(spark: SparkSession, path: str, fields: str, entries: Column, out: str) -> DataFrame:
    """The archived documents, each parsed once (``content``), stored under ``out``."""
    documents = archive_documents(spark, path).withColumn("content", fenced(responses.sole_object(trimmed(F.col("doc")), fields)))
    readable = F.col("content").isNotNull()
    documents.select("file_name", "doc_no", readable.alias("readable"), F.when(readable, entries).cast("int").alias("entries"),
                     "content", F.when(~readable, F.col("doc")).alias("doc")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_archives(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the files ``responses-*`` and ``vouchers-*`` of a folder, replacing earlier output.

    Writes the tables order_headers, order_lines, journal_lines, quarantine (documents that
    aren't one JSON object) and documents under ``out_dir``, all with file name and document
    number, and returns the last: file_name, doc_no, readable and the number of entries.
    """
    out, folder = out_dir.rstrip("/"), folder.rstrip("/")
    answers = _parsed(spark, f"{folder}/responses-*", responses.ENVELOPE, responses.entry_count(F.col("content")),
                      f"{out}/_responses")
    booked = _parsed(spark, f"{folder}/vouchers-*", vouchers.VOUCHER, F.greatest(
        F.coalesce(F.size("content.Entries"), F.lit(0)), F.lit(0)), f"{out}/_vouchers")

    def write(table: DataFrame, name: str) -> None:
        table.write.mode("overwrite").parquet(f"{out}/{name}")

    orders = responses.flatten_orders(answers.withColumnsRenamed({"file_name": "file_id", "content": "env"}))
    write(responses.order_headers(orders).withColumnRenamed("file_id", "file_name"), "order_headers")
    write(responses.order_lines(orders).withColumnRenamed("file_id", "file_name"), "order_lines")
    lines = vouchers.journal_lines(booked.select(
        F.struct("file_name", "doc_no").alias("voucher_id"), "readable", F.col("content").alias("v"),
        F.lit(None).cast("timestamp").alias("received_at")))
    write(lines.select("voucher_id.file_name", "voucher_id.doc_no", *JOURNAL_COLUMNS[1:]), "journal_lines")
    columns = ["file_name", "doc_no", "readable", "entries", "doc"]
    documents = answers.select(columns).unionByName(booked.select(columns))
    write(documents.where("not readable").select("file_name", "doc_no", "doc"), "quarantine")
    write(documents.drop("doc"), "documents")
    return spark.read.parquet(f"{out}/documents")
