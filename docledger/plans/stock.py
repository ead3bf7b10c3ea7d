"""Where delivered goods came from, and what they earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.functions.dates import month_start
from docledger.functions.decimals import MEASURE, MONEY, half_even, line_amount, share_of
from docledger.functions.text import trim_ws
from docledger.operators import orders as op
from docledger.operators.intake import run_intake
from docledger.operators.lots import first_in_first_out
from docledger.operators.measures import attach_goods, pieces
from docledger.operators.versions import current_goods
from docledger.session import materialized
from docledger.sources.tables import Tables


def traced_pieces(t: Tables, lot_columns: list[str], take_columns: list[str]) -> DataFrame:
    """Each delivered quantity with the stock-in row it came from: ``take`` and ``lot`` with the named columns, and ``pieces``."""
    staged = run_intake(t.intake_requests, t.erp_users, t.goods).staged
    lots = staged.select(F.col("GoodNumber").alias("product"), F.to_date("received_at").alias("day"),
                         half_even(F.col("qty"), 4).try_cast(MEASURE).alias("pieces"), "received_at", "request_id", "row_no",
                         trim_ws(F.col("BillNo")).alias("bill_no"), half_even(F.col("amount"), 4).alias("amount"))
    lines = op.current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date", "store_number"])
    measured = attach_goods(lines, current_goods(t.goods), ("min_unit", "main_unit", "coef"))
    delivered = pieces(F.col("qty"), F.col("unit"), F.col("g_min_unit"), F.col("g_main_unit"), F.col("g_coef"))
    takes = measured.select(F.col("good_number").alias("product"), F.to_date("bill_date").alias("day"),
                            half_even(delivered, 4).try_cast(MEASURE).alias("pieces"), "order_id", "entry_seq", "line_id",
                            "store_number", line_amount(F.col("qty"), F.col("price")).alias("amount"))
    return first_in_first_out(materialized(lots.where("pieces > 0")), materialized(takes.where("pieces > 0")),
                              ["received_at", "request_id", "row_no"], ["order_id", "entry_seq", "line_id"], lot_columns, take_columns)


def trace_stock_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivery line with the stock-in rows that it was served from, so that a bad lot can be recalled.

    Pieces that no lot covers have a row without a lot.
    """
    traced = traced_pieces(Tables(spark, base_dir), ["request_id", "row_no", "bill_no"], ["line_id", "product", "store_number"])
    return traced.select(
        "take.line_id", "lot.request_id", "lot.row_no", F.col("take.product").alias("good_number"),
        F.col("lot.bill_no").alias("lot_bill_no"), "take.store_number", "pieces")


def gross_margin_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales less purchase cost per product and month, over the very lots that were delivered.

    Pieces without a lot, a lot's amount or a price are counted but not valued.
    """
    traced = traced_pieces(Tables(spark, base_dir), ["pieces", "amount"], ["product", "day", "pieces", "amount"])
    valued = F.col("lot.amount").isNotNull() & F.col("take.amount").isNotNull()
    rows = traced.select(
        F.col("take.product").alias("good_number"), month_start("take.day").alias("month"), "pieces",
        F.when(valued, F.col("pieces")).alias("valued"),
        F.when(valued, share_of(F.col("take.amount"), F.col("pieces"), F.col("take.pieces"))).alias("sales"),
        F.when(valued, share_of(F.col("lot.amount"), F.col("pieces"), F.col("lot.pieces"))).alias("cost"))

    def total(name: str, kind):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind)

    sums = rows.groupBy("good_number", "month").agg(
        total("pieces", MEASURE).alias("pieces"), total("valued", MEASURE).alias("valued_pieces"),
        total("sales", MONEY).alias("sales"), total("cost", MONEY).alias("cost"))
    return sums.withColumn("margin", (F.col("sales") - F.col("cost")).cast(MONEY))
