"""The streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docledger.functions.arrays import array_sum
from docledger.functions.decimals import MONEY
from docledger.operators import intake, responses, vouchers
from docledger.plans.intake import RECEIPT_COLUMNS
from docledger.plans.lookups import answer_lookups, envelopes, write_envelopes
from docledger.plans.responses import SUMMARY_COLUMNS
from docledger.sources.tables import Tables
from docledger.streaming.common import (batch_path, new_run_dir, read_batches, run_available,
                                        stream_table)


def _period(ts: str):
    """Partition period of stream outputs: the calendar month of the event time."""
    return F.trunc(F.to_date(ts), "month")


def _seen_in_periods(spark: SparkSession, root: str, table: str, batch_id: int,
                     fresh: DataFrame) -> DataFrame | None:
    """Earlier batches' output rows in the periods present in ``fresh``.

    Repeated deliveries are identical, timestamp included, so a repeat can
    only collide with output of its own period. Outputs are partitioned by
    period, so only those folders are read; the list of periods of one
    micro-batch is small.
    """
    seen = read_batches(spark, root, table, before=batch_id)
    if seen is None:
        return None
    periods = [r.period for r in fresh.select("period").distinct().collect()]
    return seen.where(F.col("period").isin(periods))


def _schema(spark: SparkSession, base_dir: str, name: str):
    return getattr(Tables(spark, base_dir), name).schema


def run_intake_stream(spark: SparkSession, base_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Stage rows and write receipts per micro-batch of import requests.

    Rows of batch ``k`` go to ``routed/batch=k``, staged and rejected ones in
    folders of their own (see ``staged_rows`` and ``rejected_rows``), before its
    receipts are written: counts to ``receipts``, documents to
    ``receipt_documents``. All are overwritten on replay. Users and goods are
    read as static tables.
    """
    t = Tables(spark, base_dir)
    users, goods = t.erp_users, t.goods
    stream = stream_table(spark, base_dir, "intake_requests",
                          _schema(spark, base_dir, "intake_requests"), max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        run = intake.run_intake(batch, users, goods)
        ss = batch.sparkSession
        outcome = F.when(F.col("row_no").isNull(), "no_row").when(F.col("code").isNull(), "staged") \
            .otherwise("rejected")
        routed = run.routed.withColumn("outcome", outcome)
        routed.write.mode("overwrite").partitionBy("outcome").parquet(batch_path(root, "routed", batch_id))
        routed = ss.read.schema(routed.schema).parquet(batch_path(root, "routed", batch_id))
        intake.unreadable_of(routed.where(F.col("outcome") == "no_row")).write.mode("overwrite") \
            .parquet(batch_path(root, "unreadable", batch_id))
        summary = intake.receipt_summary(run, routed)
        summary.write.mode("overwrite").parquet(batch_path(root, "receipts", batch_id))
        summary = ss.read.schema(summary.schema).parquet(batch_path(root, "receipts", batch_id))
        intake.build_receipts(summary, routed.where(F.col("outcome") != "no_row")) \
            .write.mode("overwrite").json(batch_path(root, "receipt_documents", batch_id))

    run_available(stream, on_batch, f"{root}/_checkpoint", "intake")


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the import stream in ``root`` has accepted so far."""
    return _routed_rows(spark, root, "staged").drop("code", "reason")


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the import stream in ``root`` has rejected so far, with code and reason."""
    return _routed_rows(spark, root, "rejected")


def _routed_rows(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    return read_batches(spark, root, "routed").where(F.col("outcome") == outcome) \
        .drop("outcome", "pre_status", "unreadable_body")


def stream_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import receipts produced by the streaming import job over the whole request table."""
    root = new_run_dir(spark, "intake")
    run_intake_stream(spark, base_dir, root)
    return read_batches(spark, root, "receipts").select(*RECEIPT_COLUMNS)


def run_lookup_stream(spark: SparkSession, base_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Answer lookups per micro-batch and write their response envelopes as JSON.

    A lookup id answered in an earlier batch is skipped.
    """
    t = Tables(spark, base_dir)
    users, orders = t.erp_users, t.delivery_orders
    stream = stream_table(spark, base_dir, "lookup_requests",
                          _schema(spark, base_dir, "lookup_requests"), max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["lookup_id"]).withColumn("period", _period("requested_at"))
        seen = _seen_in_periods(batch.sparkSession, root, "answers", batch_id, fresh)
        if seen is not None:
            fresh = fresh.join(seen.select("lookup_id"), "lookup_id", "left_anti")
        answers = answer_lookups(fresh, users, orders).withColumn("period", _period("requested_at"))
        answers.write.mode("overwrite").partitionBy("period").parquet(batch_path(root, "answers", batch_id))
        answers = batch.sparkSession.read.schema(answers.schema).parquet(batch_path(root, "answers", batch_id))
        write_envelopes(envelopes(t, answers), batch_path(root, "envelopes", batch_id))

    run_available(stream, on_batch, f"{root}/_checkpoint", "lookups")


def stream_lookup_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_run_dir(spark, "lookups")
    run_lookup_stream(spark, base_dir, root)
    return read_batches(spark, root, "answers").select(
        "lookup_id", "status", "result", "order_count", "order_ids")


def run_response_stream(spark: SparkSession, base_dir: str, root: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Ingest response files per micro-batch; files seen in earlier batches are skipped."""
    stream = stream_table(spark, base_dir, "order_responses",
                          _schema(spark, base_dir, "order_responses"), max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ss = batch.sparkSession
        files = batch.dropDuplicates(["file_id"]).withColumn("period", _period("received_at"))
        seen = _seen_in_periods(ss, root, "documents", batch_id, files)
        if seen is not None:
            files = files.join(seen.select("file_id").distinct(), "file_id", "left_anti")
        files = files.drop("period")
        parsed = responses.parse_envelopes(responses.split_documents(files))
        parsed.write.mode("overwrite").parquet(batch_path(root, "_parsed", batch_id))
        parsed = ss.read.schema(parsed.schema).parquet(batch_path(root, "_parsed", batch_id))
        parsed.where(~F.col("readable")).select("file_id", "doc_no", "received_at", "doc") \
            .write.mode("overwrite").parquet(batch_path(root, "quarantine", batch_id))
        orders = responses.flatten_orders(parsed)
        responses.order_headers(orders).write.mode("overwrite") \
            .parquet(batch_path(root, "order_headers", batch_id))
        responses.order_lines(orders).write.mode("overwrite") \
            .parquet(batch_path(root, "order_lines", batch_id))
        responses.document_summary(parsed) \
            .select(*SUMMARY_COLUMNS, _period("received_at").alias("period")) \
            .write.mode("overwrite").partitionBy("period") \
            .parquet(batch_path(root, "documents", batch_id))

    run_available(stream, on_batch, f"{root}/_checkpoint", "responses")


def stream_order_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_run_dir(spark, "responses")
    run_response_stream(spark, base_dir, root)
    return read_batches(spark, root, "documents").select(*SUMMARY_COLUMNS)


def voucher_facts(docs: DataFrame) -> DataFrame:
    """Per readable voucher row: voucher_id, received_at, unbalanced, debit.

    Computed inside each row from its entries (grouped by currency with
    array functions), so the stream needs no state for it.
    """
    parsed = vouchers.parse_vouchers(docs).where("readable")
    amount = MONEY
    entries = F.coalesce(F.col("v.Entries"), F.array())
    currencies = F.array_distinct(F.transform(entries, lambda e: e["Currency"]))

    def difference(c):
        mine = F.filter(entries, lambda e: e["Currency"].eqNullSafe(c))
        d = array_sum(F.transform(mine, lambda e: e["Debit"].cast(amount)), DecimalType(38, 2))
        k = array_sum(F.transform(mine, lambda e: e["Credit"].cast(amount)), DecimalType(38, 2))
        return F.coalesce(d, F.lit(0).cast(DecimalType(38, 2))) - \
            F.coalesce(k, F.lit(0).cast(DecimalType(38, 2)))

    unbalanced = F.exists(currencies, lambda c: difference(c) != 0)
    debit = array_sum(F.transform(entries, lambda e: e["Debit"].cast(amount)), DecimalType(38, 2))
    return parsed.select("voucher_id", "received_at", unbalanced.alias("unbalanced"),
                         debit.alias("debit"))


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts per window so far: the sums of what each micro-batch has counted."""
    counts = read_batches(spark, root, "windows")
    return counts.groupBy("window_start").agg(
        *[F.sum(c).cast(counts.schema[c].dataType).alias(c) for c in counts.columns if c != "window_start"])


def run_voucher_window_stream(spark: SparkSession, base_dir: str, root: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Hourly counts of received vouchers and unbalanced ones, kept up to date per micro-batch.

    Each voucher is reduced to one fact row inside its own row; a voucher
    already counted in an earlier batch (a repeated delivery, identical and
    so received in the same month) is skipped by checking only that
    month's earlier facts. Each batch writes the counts of its new facts;
    ``window_totals`` adds them up. No watermark: late vouchers still count, and
    no keyed state grows.
    """
    stream = stream_table(spark, base_dir, "voucher_docs",
                          _schema(spark, base_dir, "voucher_docs"), max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ss = batch.sparkSession
        facts = voucher_facts(batch).distinct().withColumn("period", _period("received_at"))
        seen = _seen_in_periods(ss, root, "facts", batch_id, facts)
        if seen is not None:
            facts = facts.join(seen.select("voucher_id").distinct(), "voucher_id", "left_anti")
        facts.write.mode("overwrite").partitionBy("period") \
            .parquet(batch_path(root, "facts", batch_id))
        new = ss.read.schema(facts.schema).parquet(batch_path(root, "facts", batch_id))
        counts = new.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("vouchers"),
            F.count_if(F.col("unbalanced")).alias("unbalanced"),
            F.sum("debit").cast(DecimalType(38, 2)).alias("debit"))
        counts.write.mode("overwrite").parquet(batch_path(root, "windows", batch_id))

    run_available(stream, on_batch, f"{root}/_checkpoint", "voucher-windows")


def stream_voucher_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_run_dir(spark, "voucher-windows")
    run_voucher_window_stream(spark, base_dir, root)
    return window_totals(spark, root).select("window_start", "vouchers", "unbalanced", "debit")


def run_rejection_window_stream(spark: SparkSession, base_dir: str, root: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Ten-minute counts of refused, malformed and rejected import traffic.

    Each micro-batch writes the window counts of its own receipts, overwritten
    on replay, so a retried batch is not counted twice. ``window_totals`` adds
    them up.
    """
    t = Tables(spark, base_dir)
    users, goods = t.erp_users, t.goods
    stream = stream_table(spark, base_dir, "intake_requests",
                          _schema(spark, base_dir, "intake_requests"), max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        summary = intake.receipt_summary(intake.run_intake(batch, users, goods))
        counts = summary.groupBy(F.window("received_at", "10 minutes").start.alias("window_start")) \
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status").isin(intake.NO_TOKEN, intake.BAD_TOKEN))
                 .alias("refused"),
                 F.count_if(F.col("status") == intake.MALFORMED).alias("malformed"),
                 F.sum("rows_rejected").cast("bigint").alias("rows_rejected"))
        counts.write.mode("overwrite").parquet(batch_path(root, "windows", batch_id))

    run_available(stream, on_batch, f"{root}/_checkpoint", "rejection-windows")


def stream_rejection_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_run_dir(spark, "rejection-windows")
    run_rejection_window_stream(spark, base_dir, root)
    return window_totals(spark, root).select("window_start", "requests", "refused", "malformed",
                                               "rows_rejected")
