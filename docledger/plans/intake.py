"""Jobs over the stock-in import traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docledger.functions.dates import month_start
from docledger.functions.decimals import MEASURE, MONEY
from docledger.functions.text import strip_bom, trim_ws
from docledger.operators import intake as op
from docledger.operators.responses import sole_object
from docledger.operators.sizing import fenced
from docledger.sources import sheets
from docledger.sources.tables import Tables

RECEIPT_COLUMNS = ["request_id", "status", "result", "task_id",
                   "rows_total", "rows_staged", "rows_rejected"]


def intake_run(spark: SparkSession, base_dir: str) -> op.IntakeRun:
    t = Tables(spark, base_dir)
    return op.run_intake(t.intake_requests, t.erp_users, t.goods)


def import_stock_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt summary of the import endpoint: one row per request.

    status is no_token, bad_token, malformed, ok or rows_failed; result is the
    receipt's Result code; task_id the client's task id or a generated one.
    """
    run = intake_run(spark, base_dir)
    return op.receipt_summary(run).select(*RECEIPT_COLUMNS)


def import_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The receipt document of every import request: Result, Value, Messages, Errors.

    Messages list the staged rows and Errors the rejected ones, in row
    order; a refused or unreadable request carries one error.
    """
    run = intake_run(spark, base_dir)
    return op.build_receipts(op.receipt_summary(run), run.rows)


def write_import_run(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the import and write its outputs under ``out_dir``.

    ``staged`` and ``rejected`` row tables (Parquet), ``unreadable`` bodies
    and ``receipts`` (one JSON document per request) are written with
    overwrite, so a rerun replaces its outputs. Receipts are built from the
    row tables as stored, and written after them. No token is written.
    Returns the receipt summary.
    """
    return _write_run(intake_run(spark, base_dir), out_dir)


def _write_run(run: op.IntakeRun, out_dir: str, answer_unreadable: bool = True) -> DataFrame:
    spark = run.routed.sparkSession
    out = out_dir.rstrip("/")
    run.routed.write.mode("overwrite").parquet(f"{out}/routed")
    routed = spark.read.parquet(f"{out}/routed")
    rows = routed.where(F.col("row_no").isNotNull()).drop("pre_status", "unreadable_body")
    rows.where(F.col("code").isNull()).drop("code", "reason") \
        .write.mode("overwrite").parquet(f"{out}/staged")
    rows.where(F.col("code").isNotNull()).write.mode("overwrite").parquet(f"{out}/rejected")
    op.unreadable_of(routed).write.mode("overwrite").parquet(f"{out}/unreadable")
    summary = op.receipt_summary(run, routed)
    if not answer_unreadable:
        summary = summary.where(F.col("status") != op.MALFORMED)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    op.build_receipts(summary, rows).write.mode("overwrite").json(f"{out}/receipts")
    return summary.select(*RECEIPT_COLUMNS)


def sheet_run(spark: SparkSession, base_dir: str) -> op.IntakeRun:
    """The import rules applied to exported stock-in sheets, one batch per sheet.

    Sheets come from within the house, so no token is checked. The sheet's id
    takes the place of the request id, and its rows stay columns: no request
    bodies are written and parsed again.
    """
    t = Tables(spark, base_dir)
    batches = sheets.sheet_rows(t.sheet_exports).select(
        F.col("sheet_id").alias("request_id"), F.col("exported_at").alias("received_at"),
        F.when(F.col("readable"), op.generated_task_id(F.concat(F.lit("sheet:"), "sheet_id"))).alias("task_id"),
        F.when(~F.col("readable"), op.MALFORMED).alias("pre_status"),
        F.col("content").alias("body"), fenced(F.col("rows")).alias("details"))
    return op.IntakeRun(batches.drop("details"), op.route_rows(batches, t.goods))


def import_sheet_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the exported stock-in sheets with the first rule that it fails, if any."""
    return sheet_run(spark, base_dir).rows.select(
        F.col("request_id").alias("sheet_id"), "row_no", F.col("BillNo").alias("bill_no"),
        F.col("GoodNumber").alias("good_number"), F.col("qty_text").alias("qty"),
        F.col("amount_text").alias("amount"), "code")


def write_sheet_import(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Import the exported sheets and write the outputs of ``write_import_run`` for them.

    There is one receipt for each readable sheet; the others are set aside as unreadable.
    """
    return _write_run(sheet_run(spark, base_dir), out_dir, answer_unreadable=False)


def sheet_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported stock-in sheets as import requests, ready to be posted or imported."""
    return sheets.read_sheet_exports(Tables(spark, base_dir).sheet_exports)


def stock_in_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock-in bill number, what was staged across all import requests."""
    staged = intake_run(spark, base_dir).staged
    return staged.withColumn("bill_no", trim_ws(F.col("BillNo"))).groupBy("bill_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("GoodNumber").alias("goods"),
        F.sum("qty").cast(MEASURE).alias("qty"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def batch_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail rows repeating an earlier row of the same batch exactly (tokens ignored)."""
    t = Tables(spark, base_dir)
    batches = op.parse_batches(t.intake_requests.select("request_id", "body")) \
        .where("body_ok")
    rows = batches.select("request_id", F.posexplode("details").alias("_pos", "el")) \
        .where(F.col("el").isNotNull()) \
        .select("request_id", (F.col("_pos") + 1).cast("int").alias("row_no"),
                "el.BillNo", "el.GoodNumber", "el.Qty", "el.Amount")
    w = Window.partitionBy("request_id", "BillNo", "GoodNumber", "Qty", "Amount")
    return rows.withColumn("first_row_no", F.min("row_no").over(w)) \
        .where(F.col("row_no") > F.col("first_row_no")) \
        .select("request_id", "row_no", "first_row_no")


def intake_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, staged and rejected rows per day of receipt and status."""
    summary = op.receipt_summary(intake_run(spark, base_dir))
    return summary.groupBy(F.to_date("received_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("rows_staged").cast("bigint").alias("rows_staged"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"))


def rejection_reasons_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected import rows per month of receipt and rule code, with their share."""
    rows = intake_run(spark, base_dir).rows.withColumn("month", month_start("received_at"))
    totals = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_all"))
    rejected = rows.where(F.col("code").isNotNull()).groupBy("month", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("request_id").alias("requests"))
    return rejected.join(totals, "month").select(
        "month", "code", "rows", "requests",
        (F.col("rows") / F.col("_all")).cast("double").alias("share"))


def task_id_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client task ids used by more than one import request."""
    t = Tables(spark, base_dir)
    batch = sole_object(trim_ws(strip_bom(F.col("body"))), "ID: variant")
    reqs = t.intake_requests.select("request_id", "received_at", fenced(batch["ID"]).alias("_id")) \
        .select("request_id", "received_at", fenced(op.text_only(F.col("_id"))).alias("task_id")) \
        .where(F.col("task_id") != "")
    return reqs.groupBy("task_id").agg(
        F.count(F.lit(1)).cast("int").alias("requests"),
        F.min(F.struct("received_at", "request_id"))["request_id"].alias("first_request_id"),
        F.max(F.struct("received_at", "request_id"))["request_id"].alias("last_request_id")) \
        .where(F.col("requests") >= 2)


def resent_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests sent more than once with the same token and identical body.

    Bodies are grouped by their SHA-256 digest so that only fixed-size keys
    cross the shuffle; tokens are not output.
    """
    t = Tables(spark, base_dir)
    reqs = t.intake_requests.where(F.col("body").isNotNull()).select(
        "request_id", "received_at", "usr_token",
        F.sha2(F.col("body"), 256).alias("_digest"), F.length("body").alias("_len"))
    g = reqs.groupBy("usr_token", "_digest", "_len").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min("request_id").alias("first_request_id"),
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    return g.where(F.col("copies") >= 2).select(
        "first_request_id", "copies",
        F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).cast("bigint")
        .alias("span_seconds"))


def late_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that reached the server more than one hour after being sent."""
    t = Tables(spark, base_dir)
    r = t.intake_requests.select(
        "request_id", F.to_date("sent_at").alias("day"),
        F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")).alias("_us"))
    return r.where(F.col("_us") > 3_600_000_000).select(
        "request_id", "day", F.floor(F.col("_us") / 1_000_000).cast("bigint").alias("delay_seconds"))


def intake_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 transfer delay (ms) per month of sending.

    ``percentile_approx`` keeps a bounded quantile summary per group
    (relative rank error 1/accuracy), merged map-side, and returns values
    that occur in the data.
    """
    t = Tables(spark, base_dir)
    r = t.intake_requests.select(
        month_start("sent_at").alias("month"),
        F.timestamp_diff("MILLISECOND", F.col("sent_at"), F.col("received_at")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], 10000)
    return r.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "month", "n", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"), F.col("_q")[2].cast("bigint").alias("p99"))


def top_importers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five ERP users whose tokens staged the most rows each month."""
    t = Tables(spark, base_dir)
    run = op.run_intake(t.intake_requests, t.erp_users, t.goods)
    summary = op.receipt_summary(run).where(F.col("status").isin(op.OK, op.ROWS_FAILED))
    owners = (
        t.erp_users.where((F.col("forbidden") == 0) & F.col("token").isNotNull())
        .groupBy("token").agg(F.min("user_id").alias("user_id")))
    tokens = t.intake_requests.select("request_id", "usr_token")
    per = summary.join(tokens, "request_id") \
        .join(owners, F.col("usr_token") == F.col("token")) \
        .groupBy(month_start("received_at").alias("month"), "user_id").agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("rows_staged").cast("bigint").alias("rows_staged"))
    w = Window.partitionBy("month").orderBy(F.col("rows_staged").desc(), F.col("user_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5) \
        .select("month", F.col("rank").cast("int"), "user_id", "requests", "rows_staged")


def disabled_token_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly use of tokens that belong only to disabled users, per channel."""
    t = Tables(spark, base_dir)
    u = t.erp_users.where(F.col("token").isNotNull())
    enabled = u.where(F.col("forbidden") == 0).select("token").distinct()
    disabled = (
        u.where(F.col("forbidden") != 0).join(enabled, "token", "left_anti")
        .select("user_id", "token"))
    intake = t.intake_requests.select(
        F.lit("intake").alias("channel"), F.col("received_at").alias("ts"), "usr_token")
    lookups = t.lookup_requests.select("lookup_id", "requested_at", "usr_token").distinct() \
        .select(F.lit("lookup").alias("channel"), F.col("requested_at").alias("ts"), "usr_token")
    hits = intake.unionByName(lookups).join(disabled, F.col("usr_token") == F.col("token"))
    return hits.groupBy("user_id", "channel", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


# Reference SQL (DuckDB dialect) for the jobs above that read flat columns only.

LATE_INTAKE_SQL = """
SELECT request_id, CAST(sent_at AS DATE) AS day,
       CAST(floor(epoch_us(received_at - sent_at) / 1000000) AS BIGINT) AS delay_seconds
FROM intake_requests WHERE epoch_us(received_at - sent_at) > 3600000000
"""

RESENT_BATCHES_SQL = """
SELECT min(request_id) AS first_request_id, CAST(count(*) AS INTEGER) AS copies,
       CAST(floor(epoch_us(max(received_at) - min(received_at)) / 1000000) AS BIGINT) AS span_seconds
FROM intake_requests WHERE body IS NOT NULL
GROUP BY usr_token, body HAVING count(*) >= 2
"""

DISABLED_TOKEN_USE_SQL = """
WITH dis AS (
  SELECT user_id, token FROM erp_users u
  WHERE token IS NOT NULL AND forbidden <> 0
    AND NOT EXISTS (SELECT 1 FROM erp_users e WHERE e.forbidden = 0 AND e.token = u.token)
),
req AS (
  SELECT 'intake' AS channel, received_at AS ts, usr_token FROM intake_requests
  UNION ALL
  SELECT 'lookup', requested_at, usr_token FROM (SELECT DISTINCT lookup_id, requested_at, usr_token
                                                 FROM lookup_requests)
)
SELECT d.user_id, r.channel, CAST(date_trunc('month', r.ts) AS DATE) AS month, count(*) AS requests,
       min(r.ts) AS first_seen, max(r.ts) AS last_seen
FROM req r JOIN dis d ON r.usr_token = d.token GROUP BY 1, 2, 3
"""
