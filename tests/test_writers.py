"""Writers and merges: reruns replace, replays change nothing, documents round-trip."""

import glob
import os
import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from docledger.operators import responses as rop
from docledger.plans import intake, ledger, lookups, sales
from docledger.sources.tables import Tables
from tests.compare import assert_same


def _all_text(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "**", "*"), recursive=True):
        if os.path.isfile(path) and not path.endswith(".crc"):
            with open(path, "rb") as f:
                out.append(f.read())
    return b"".join(out)


def test_import_writer_reruns_and_keeps_tokens_out(spark, sf001):
    out = tempfile.mkdtemp(prefix="import-")
    first = [r.asDict() for r in intake.write_import_run(spark, sf001, out).collect()]
    n_staged = spark.read.parquet(f"{out}/staged").count()
    again = intake.write_import_run(spark, sf001, out)
    assert spark.read.parquet(f"{out}/staged").count() == n_staged
    assert spark.read.json(f"{out}/receipts").count() == len(first)
    assert_same(again, first)
    assert_same(again, [r.asDict() for r in intake.import_stock_in(spark, sf001).collect()])
    tokens = [r.token for r in Tables(spark, sf001).erp_users.collect() if r.token]
    text = _all_text(out)
    assert not any(t.encode() in text for t in tokens)
    staged = spark.read.parquet(f"{out}/staged")
    assert {"request_id", "task_id", "row_no", "BillNo", "GoodNumber", "qty", "amount"} \
        <= set(staged.columns)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.where("code is null or reason is null").count() == 0


def test_published_documents_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="orders-")
    sales.write_delivery_orders(spark, sf001, out)
    docs = spark.read.schema(rop.ORDER[len("struct<"):-1].replace(": ", " ")).json(out)
    assert docs.count() == Tables(spark, sf001).delivery_orders.count()
    assert docs.where(F.col("Count") != F.size("Entries")).count() == 0
    totals = docs.select(F.col("BillNo").alias("bill_no"), F.explode_outer("Entries").alias("e"))
    pub = sales.publish_delivery_orders(spark, sf001)
    got = totals.groupBy("bill_no").agg(
        F.coalesce(F.sum("e.Amount"), F.lit(0)).cast("decimal(38,2)").alias("a"))
    want = pub.groupBy("bill_no").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("a"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    entries = [e for line in spark.read.text(out).collect() for e in json.loads(line.value)["Entries"]]
    assert all({"V", "W", "MainUnitQty", "MinUnitQty"} <= e.keys() for e in entries)
    assert any(e["W"] is None for e in entries)
    dates = docs.where("Date <> ''").select("Date").limit(50).collect()
    assert all(d.Date.count("/") == 2 for d in dates)


def test_voucher_writers(spark, sf001):
    out = tempfile.mkdtemp(prefix="vouchers-")
    lines = ledger.write_vouchers(spark, sf001, out)
    assert lines.count() == ledger.ingest_vouchers(spark, sf001).count()
    heads = spark.read.parquet(f"{out}/voucher_heads")
    assert heads.groupBy("voucher_id").count().where("count > 1").count() == 0
    sv = tempfile.mkdtemp(prefix="sales-vouchers-")
    ledger.write_sales_vouchers(spark, sf001, sv)
    docs = spark.read.json(sv)
    sums = docs.select(F.aggregate("Entries", F.lit(0.0), lambda a, e: a + e["Debit"] - e["Credit"])
                       .alias("d"))
    assert sums.where(F.abs("d") > 1e-6).count() == 0


def test_lookup_envelopes(spark, sf001):
    env = lookups.lookup_envelopes(spark, sf001).select("lookup_id", "envelope.*")
    ans = lookups.serve_order_lookups(spark, sf001)
    j = env.join(ans, "lookup_id")
    assert j.where(F.col("Count") != F.col("order_count")).count() == 0
    assert j.where((F.col("status") == "failed") & (F.size("Error") != 1)).count() == 0
    assert j.where((F.col("status") == "not_found") & (F.size("Message") != 1)).count() == 0


def _goods_batches(spark, base):
    g = Tables(spark, base).goods
    return [g.where(F.col("good_id") % 3 == k) for k in range(3)]
