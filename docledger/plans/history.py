"""Jobs that tell how orders and figures came to be what they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docledger.functions.dates import month_start
from docledger.functions.decimals import MONEY, line_amount
from docledger.plans.responses import received_copies
from docledger.sources.tables import Tables

# The kinds of events, in the order in which simultaneous ones are listed.
ISSUED, REISSUED, LOOKUP, RECEIVED = "issued", "reissued", "lookup", "received"


def monthly_sales_as_reported(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's orders and sales as they were known at the start of every later month.

    A version of an order counts from the month after it was written until the month
    after its successor. These two changes are summed per month and date of report
    first, so that the running totals only see months.
    """
    t = Tables(spark, base_dir)
    amounts = t.delivery_lines.groupBy("order_id").agg(F.sum(line_amount(F.col("qty"), F.col("price"))).alias("amount"))
    versions = Window.partitionBy("bill_no").orderBy("modified_at", "order_id")
    orders = t.delivery_orders.select(
        "order_id", month_start("bill_date").alias("month"), F.add_months(month_start("modified_at"), 1).alias("known"),
        F.add_months(month_start(F.lead("modified_at").over(versions)), 1).alias("replaced"))
    first_report = F.add_months("month", 1)
    last_report = t.delivery_orders.select(F.add_months(month_start(F.max("modified_at")), 1)).scalar()

    def change(when: str, sign: int):
        return F.struct(F.greatest(when, first_report).alias("as_of"), F.lit(sign).alias("orders"),
                        (F.coalesce("amount", F.lit(0).cast(MONEY)) * sign).cast(MONEY).alias("amount"))

    changes = orders.join(amounts, "order_id", "left").select("month", F.inline(F.when(
        F.col("replaced").isNull(), F.array(change("known", 1))).otherwise(
        F.array(change("known", 1), change("replaced", -1)))))
    months = t.delivery_orders.select(month_start("bill_date").alias("month")).distinct()
    reports = months.where(first_report <= last_report).select("month", F.explode(
        F.sequence(first_report, F.greatest(first_report, last_report), F.expr("interval 1 month"))).alias("as_of"))
    added = changes.groupBy("month", "as_of").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    by_report = Window.partitionBy("month").orderBy("as_of")
    change_or_none = F.coalesce("amount", F.lit(0)).cast(MONEY)
    return reports.join(added, ["month", "as_of"], "left").select(
        "month", "as_of", F.coalesce(F.sum("orders").over(by_report), F.lit(0)).cast("long").alias("orders"),
        F.sum(change_or_none).over(by_report).cast(MONEY).alias("amount"),
        F.when(F.row_number().over(by_report) > 1, change_or_none).alias("change"))


def bill_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything that happened to each bill number, in time order.

    Steps are numbered within a day first and moved on by the events of earlier
    days, so that a bill number that is looked up all the time isn't one task's work.
    """
    t = Tables(spark, base_dir)
    versions = Window.partitionBy("bill_no").orderBy("modified_at", "order_id")
    issues = t.delivery_orders.select(
        "bill_no", F.when(F.row_number().over(versions) == 1, ISSUED).otherwise(REISSUED).alias("event"),
        F.col("modified_at").alias("happened_at"), F.col("order_id").alias("ref_id"))
    lookups = t.lookup_requests.select("bill_no", F.lit(LOOKUP).alias("event"), F.col("requested_at").alias("happened_at"),
                                       F.col("lookup_id").alias("ref_id")).distinct()
    copies = received_copies(spark, base_dir).select(
        F.col("o.BillNo").alias("bill_no"), F.lit(RECEIVED).alias("event"), F.col("received_at").alias("happened_at"),
        F.col("file_id").alias("ref_id")).distinct()
    events = issues.unionByName(lookups).unionByName(copies).where(F.col("bill_no") != "") \
        .withColumn("day", F.to_date("happened_at"))

    earlier = Window.partitionBy("bill_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("bill_no", "day").agg(F.count(F.lit(1)).alias("n"), F.max("happened_at").alias("latest")) \
        .select("bill_no", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("done"),
                F.max("latest").over(earlier).alias("before"))
    rank = F.array_position(F.array(*map(F.lit, [ISSUED, REISSUED, LOOKUP, RECEIVED])), F.col("event"))
    within = Window.partitionBy("bill_no", "day").orderBy("happened_at", rank, "ref_id")
    placed = events.select("*", F.row_number().over(within).alias("place"), F.lag("happened_at").over(within).alias("previous"))
    return placed.join(days, ["bill_no", "day"]).select(
        "bill_no", (F.col("done") + F.col("place")).cast("int").alias("step"), "event", "happened_at", "ref_id",
        F.timestamp_diff("SECOND", F.coalesce("previous", "before"), F.col("happened_at")).alias("wait_seconds"))


MONTHLY_SALES_AS_REPORTED_SQL = """
WITH sums AS (
  SELECT order_id, sum(round_even(CAST(qty AS DECIMAL(20,6)) * CAST(price AS DECIMAL(18,6)), 2)) AS amount
  FROM delivery_lines GROUP BY order_id),
months AS (SELECT DISTINCT CAST(date_trunc('month', bill_date) AS DATE) AS month FROM delivery_orders),
reports AS (
  SELECT CAST(unnest(generate_series(
           (SELECT min(month) FROM months)::TIMESTAMP,
           (SELECT date_trunc('month', max(modified_at)) + INTERVAL 1 MONTH FROM delivery_orders)::TIMESTAMP,
           INTERVAL 1 MONTH)) AS DATE) AS as_of),
known AS (
  SELECT as_of, bill_date, order_id FROM reports JOIN delivery_orders ON modified_at < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, bill_no ORDER BY modified_at DESC, order_id DESC) = 1),
figures AS (
  SELECT as_of, CAST(date_trunc('month', bill_date) AS DATE) AS month, count(*) AS orders, sum(amount) AS amount
  FROM known LEFT JOIN sums USING (order_id) GROUP BY ALL)
SELECT month, as_of, coalesce(orders, 0) AS orders, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(amount, 0) - lag(coalesce(amount, 0)) OVER (PARTITION BY month ORDER BY as_of) AS DECIMAL(38,2)) AS change
FROM months JOIN reports ON as_of > month LEFT JOIN figures USING (month, as_of)
"""
