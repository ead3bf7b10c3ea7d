"""Streams stopped and restarted from their checkpoint equal the batch jobs."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docledger.plans import intake
from docledger.streaming import jobs
from docledger.streaming.common import read_batches
from tests import brute
from tests.compare import assert_same

STATIC = ["erp_users", "goods", "delivery_orders", "delivery_lines", "base_items", "accounts"]


def staged_source(src_base, name, order_col, parts):
    """A scratch base folder whose ``name`` table is a folder of ``parts`` files.

    Returns (base, list of part tables); only the static tables are present
    at first, parts are added by the caller.
    """
    base = tempfile.mkdtemp(prefix="docledger-stream-")
    for t in STATIC:
        shutil.copy(os.path.join(src_base, f"{t}.parquet"), base)
    os.makedirs(os.path.join(base, f"{name}.parquet"))
    tbl = pq.read_table(os.path.join(src_base, f"{name}.parquet")).sort_by(order_col)
    n = tbl.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    return base, [tbl.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]


def add_part(base, name, i, tbl):
    pq.write_table(tbl, os.path.join(base, f"{name}.parquet", f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def src(sf001):
    return sf001


def test_intake_stream_restart(spark, src):
    base, parts = staged_source(src, "intake_requests", "received_at", 4)
    root = tempfile.mkdtemp(prefix="docledger-run-")
    add_part(base, "intake_requests", 0, parts[0])
    add_part(base, "intake_requests", 1, parts[1])
    jobs.run_intake_stream(spark, base, root, max_files_per_trigger=1)
    first = read_batches(spark, root, "receipts").count()
    assert first == parts[0].num_rows + parts[1].num_rows
    add_part(base, "intake_requests", 2, parts[2])
    add_part(base, "intake_requests", 3, parts[3])
    jobs.run_intake_stream(spark, base, root, max_files_per_trigger=1)
    jobs.run_intake_stream(spark, base, root, max_files_per_trigger=1)
    got = read_batches(spark, root, "receipts").select(*intake.RECEIPT_COLUMNS)
    assert_same(got, [r.asDict() for r in intake.import_stock_in(spark, src).collect()])
    run = intake.intake_run(spark, src)
    for streamed, batch in ((jobs.staged_rows(spark, root), run.staged), (jobs.rejected_rows(spark, root), run.rejected)):
        assert_same(streamed, [r.asDict() for r in batch.collect()])
    documents = spark.read.json(f"{root}/receipt_documents")
    assert_same(documents.select("request_id", "Result", "Value", F.size("Messages").alias("n"), F.size("Errors").alias("e")),
                [dict(request_id=r.request_id, Result=r.Result, Value=r.Value, n=len(r.Messages), e=len(r.Errors))
                 for r in intake.import_receipts(spark, src).collect()])


def test_lookup_stream_drops_repeats_across_batches(spark, src):
    base, parts = staged_source(src, "lookup_requests", "requested_at", 3)
    root = tempfile.mkdtemp(prefix="docledger-run-")
    for i, p in enumerate(parts):
        add_part(base, "lookup_requests", i, p)
    # a second copy of the first part arrives later, in its own file
    add_part(base, "lookup_requests", 9, parts[0])
    jobs.run_lookup_stream(spark, base, root, max_files_per_trigger=1)
    got = read_batches(spark, root, "answers").select(
        "lookup_id", "status", "result", "order_count", "order_ids")
    assert_same(got, brute.serve_order_lookups(src))
    envelopes = spark.read.json(f"{root}/envelopes").select("lookup_id", "Result", "Count")
    assert_same(envelopes, [dict(lookup_id=r["lookup_id"], Result=r["result"], Count=r["order_count"])
                            for r in brute.serve_order_lookups(src)])


def test_voucher_windows_stream(spark, src):
    base, parts = staged_source(src, "voucher_docs", "received_at", 3)
    root = tempfile.mkdtemp(prefix="docledger-run-")
    add_part(base, "voucher_docs", 0, parts[0])
    jobs.run_voucher_window_stream(spark, base, root, max_files_per_trigger=1)
    add_part(base, "voucher_docs", 1, parts[1])
    add_part(base, "voucher_docs", 2, parts[2])
    add_part(base, "voucher_docs", 3, parts[1])
    jobs.run_voucher_window_stream(spark, base, root, max_files_per_trigger=1)
    got = jobs.window_totals(spark, root)
    bal = {}
    for r in brute.check_voucher_balance(src):
        bal[r["voucher_id"]] = bal.get(r["voucher_id"], False) or r["difference"] != 0
    debit = {}
    for l in brute.journal(src):
        if l["debit"] is not None:
            debit[l["voucher_id"]] = debit.get(l["voucher_id"], 0) + l["debit"]
    exp = {}
    for h in brute.voucher_heads(src):
        t = h["received_at"]
        w = t.replace(minute=0, second=0, microsecond=0)
        e = exp.setdefault(w, dict(window_start=w, vouchers=0, unbalanced=0, debit=None))
        e["vouchers"] += 1
        e["unbalanced"] += int(bal.get(h["voucher_id"], False))
        if h["voucher_id"] in debit:
            e["debit"] = (e["debit"] or 0) + debit[h["voucher_id"]]
    assert_same(got, list(exp.values()))


def test_rejection_windows_stream(spark, src):
    base, parts = staged_source(src, "intake_requests", "received_at", 3)
    root = tempfile.mkdtemp(prefix="docledger-run-")
    add_part(base, "intake_requests", 0, parts[0])
    jobs.run_rejection_window_stream(spark, base, root, max_files_per_trigger=1)
    add_part(base, "intake_requests", 1, parts[1])
    add_part(base, "intake_requests", 2, parts[2])
    jobs.run_rejection_window_stream(spark, base, root, max_files_per_trigger=1)
    got = jobs.window_totals(spark, root)
    s = intake.import_stock_in(spark, src).join(
        spark.read.parquet(os.path.join(src, "intake_requests.parquet"))
        .select("request_id", "received_at"), "request_id")
    exp = s.groupBy(F.window("received_at", "10 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").isin("no_token", "bad_token")).alias("refused"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"))
    assert_same(got, [r.asDict() for r in exp.collect()])
