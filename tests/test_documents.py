"""Document jobs against plain-Python restatements of their rules."""

import os

import pytest
from pyspark.sql import functions as F

from docledger.plans import intake, ledger, lookups
from tests import brute
from tests.compare import assert_same

SCALES = ["sf0.01", "odd"]


def base_of(scale):
    from tests.conftest import data_root
    return os.path.join(data_root(), scale)


@pytest.mark.parametrize("scale", SCALES)
def test_import_stock_in(spark, scale):
    base = base_of(scale)
    expected, _ = brute.import_stock_in(base)
    got = intake.import_stock_in(spark, base)
    cols = ["request_id", "status", "result", "rows_total", "rows_staged", "rows_rejected"]
    assert_same(got, expected, cols)
    # client task ids are kept; missing ones are generated, never null when admitted
    gen = got.where(F.col("status").isin("ok", "rows_failed"))
    exp_ids = {r["request_id"]: r["task_id"] for r in expected if r["task_id"]}
    for r in gen.collect():
        want = exp_ids[r.request_id]
        assert r.task_id and (want == "<generated>" or r.task_id == want)


@pytest.mark.parametrize("scale", SCALES)
def test_stock_in_bills(spark, scale):
    base = base_of(scale)
    assert_same(intake.stock_in_bills(spark, base), brute.stock_in_bills(base))


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_vouchers(spark, scale):
    base = base_of(scale)
    assert_same(ledger.ingest_vouchers(spark, base), brute.journal(base),
                ledger.JOURNAL_COLUMNS)


@pytest.mark.parametrize("job", ["check_voucher_balance", "rollup_accounts",
                                 "account_running_balance", "fifo_receivable_settlement"])
@pytest.mark.parametrize("scale", SCALES)
def test_ledger_jobs(spark, scale, job):
    base = base_of(scale)
    assert_same(getattr(ledger, job)(spark, base), getattr(brute, job)(base))


@pytest.mark.parametrize("scale", SCALES)
def test_serve_order_lookups(spark, scale):
    base = base_of(scale)
    assert_same(lookups.serve_order_lookups(spark, base), brute.serve_order_lookups(base))
