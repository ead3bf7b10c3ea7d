"""Jobs over logged order lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.functions.unicode import nfkc_key
from docledger.operators.intake import valid_tokens
from docledger.operators.sizing import fenced
from docledger.plans.sales import documents_of
from docledger.sources.tables import Tables

FAILED, NOT_FOUND, OK = "failed", "not_found", "ok"


def distinct_lookups(t: Tables) -> DataFrame:
    """Logged repeats are identical rows, so a plain distinct keeps one per lookup_id."""
    return t.lookup_requests.select("lookup_id", "requested_at", "usr_token", "bill_no").distinct()


def orders_by_bill(orders: DataFrame) -> DataFrame:
    """Per bill number: number of orders and their ids ascending (bounded by re-issues)."""
    return orders.groupBy("bill_no").agg(
        F.count(F.lit(1)).cast("int").alias("order_count"),
        F.array_sort(F.collect_list("order_id")).alias("order_ids"))


def answer_lookups(lookups: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Status, result, order count and ids for each lookup row given."""
    tokens = valid_tokens(users)
    by_bill = orders_by_bill(orders).withColumnRenamed("bill_no", "_bill")
    j = lookups.join(tokens, F.col("usr_token") == F.col("_valid_token"), "left") \
        .join(by_bill, F.col("bill_no") == F.col("_bill"), "left")
    admitted = F.col("_valid_token").isNotNull()
    found = admitted & F.col("order_count").isNotNull()
    status = F.when(~admitted, F.lit(FAILED)).when(found, F.lit(OK)).otherwise(F.lit(NOT_FOUND))
    empty = F.array().cast("array<bigint>")
    return j.select(
        "lookup_id", "requested_at", "bill_no", status.alias("status"),
        F.when(admitted, F.lit(1)).otherwise(F.lit(0)).alias("result"),
        F.when(found, F.col("order_count")).otherwise(F.lit(0)).cast("int").alias("order_count"),
        F.when(found, F.col("order_ids")).otherwise(empty).alias("order_ids"))


def serve_order_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """One answer per distinct lookup: failed, not_found or ok, with matching order ids."""
    t = Tables(spark, base_dir)
    return answer_lookups(distinct_lookups(t), t.erp_users, t.delivery_orders) \
        .select("lookup_id", "status", "result", "order_count", "order_ids")


def lookup_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One response envelope per lookup: Result, Message, Error, Count, Orders.

    Orders carry the published order documents for the bill number.
    """
    t = Tables(spark, base_dir)
    return envelopes(t, answer_lookups(distinct_lookups(t), t.erp_users, t.delivery_orders))


def envelopes(t: Tables, answers: DataFrame) -> DataFrame:
    """The response envelopes of answered lookups. Only orders asked for are built."""
    asked = answers.where(F.col("status") == OK).select("bill_no").distinct()
    docs = documents_of(t, t.delivery_orders.join(asked, "bill_no", "left_semi"))
    per_bill = docs.groupBy(F.col("order.BillNo").alias("_bill")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("order_id"), F.col("order")))).alias("_docs"))
    j = answers.join(per_bill, (F.col("status") == OK) & (F.col("bill_no") == F.col("_bill")),
                     "left")
    notice = "struct<ID: int, Description: string>"
    none = F.array().cast(f"array<{notice}>")
    msg = F.when(F.col("status") == NOT_FOUND, F.array(F.struct(
        F.lit(0).alias("ID"),
        F.concat(F.lit("delivery order "), F.coalesce(F.col("bill_no"), F.lit("")),
                 F.lit(" does not exist")).alias("Description")))).otherwise(none)
    err = F.when(F.col("status") == FAILED, F.array(F.struct(
        F.lit(0).alias("ID"), F.lit("authentication failed").alias("Description")))) \
        .otherwise(none)
    orders = F.transform(F.coalesce(F.col("_docs"), F.array()), lambda d: d["order"])
    return j.select("lookup_id", F.struct(
        F.col("result").alias("Result"), msg.alias("Message"), err.alias("Error"),
        F.size(orders).alias("Count"), orders.alias("Orders")).alias("envelope"))


def write_lookup_envelopes(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_envelopes(lookup_envelopes(spark, base_dir), out_dir)


def write_envelopes(documents: DataFrame, out_dir: str) -> None:
    """Write one JSON envelope per line, with all fields, replacing earlier output."""
    documents.select("lookup_id", "envelope.*").write.mode("overwrite") \
        .option("ignoreNullFields", "false").json(out_dir)


def lookup_hit_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused, not found and answered lookups per day, with the hit rate."""
    t = Tables(spark, base_dir)
    a = answer_lookups(distinct_lookups(t), t.erp_users, t.delivery_orders)
    g = a.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == NOT_FOUND).alias("not_found"),
        F.count_if(F.col("status") == OK).alias("ok"))
    admitted = F.col("ok") + F.col("not_found")
    return g.withColumn("hit_rate", F.when(admitted > 0, F.col("ok") / admitted).cast("double"))


def suggest_bill_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For lookups that found nothing, existing bill numbers the caller probably meant.

    A bill matches when its normalised form (NFKC, trimmed, upper case)
    equals the request's (``normalized``), or when the request equals the
    bill's normalised form without its last character (``truncated``).
    Both are equi-joins on a computed key.
    """
    t = Tables(spark, base_dir)
    a = answer_lookups(distinct_lookups(t), t.erp_users, t.delivery_orders) \
        .where((F.col("status") == NOT_FOUND) & F.col("bill_no").isNotNull()) \
        .select("lookup_id", fenced(nfkc_key(F.col("bill_no"))).alias("_key"))
    bills = t.delivery_orders.select(F.col("bill_no").alias("_bill")).distinct() \
        .withColumn("_norm", nfkc_key(F.col("_bill")))
    # both keys of a bill come from one normalisation (a Python step): the
    # full form ranks 1, the form without its last character ranks 2
    norm = F.col("_norm")
    cut = F.when(F.length(norm) > 0, F.expr("substring(_norm, 1, length(_norm) - 1)"))
    keys = bills.select("_bill", F.inline(F.array(
        F.struct(norm.alias("_k"), F.lit(1).alias("_rank")),
        F.struct(cut.alias("_k"), F.lit(2).alias("_rank"))))).where(F.col("_k").isNotNull())
    m = a.join(keys, F.col("_key") == F.col("_k"))
    g = m.groupBy("lookup_id", F.col("_bill").alias("bill_no")).agg(F.min("_rank").alias("_r"))
    return g.select("lookup_id", "bill_no",
                    F.when(F.col("_r") == 1, F.lit("normalized")).otherwise(F.lit("truncated"))
                    .alias("kind"))
