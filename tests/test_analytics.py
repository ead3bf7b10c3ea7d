"""Approximate jobs within their tolerances, the classifier's holdout accuracy,
and remaining ledger and notice jobs against plain Python."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docledger.functions.decimals import line_amount
from docledger.operators.orders import current_order_lines
from docledger.plans import approx, insights, ledger, notices
from docledger.sources.tables import Tables
from tests import brute
from tests.compare import assert_same


def base_of(scale):
    from tests.conftest import data_root
    return os.path.join(data_root(), scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_account_tree_totals(spark, scale):
    base = base_of(scale)
    assert_same(ledger.account_tree_totals(spark, base), brute.account_tree_totals(base))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_vs_ledger_daily(spark, scale):
    base = base_of(scale)
    assert_same(ledger.sales_vs_ledger_daily(spark, base), brute.sales_vs_ledger_daily(base))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_notices(spark, scale):
    base = base_of(scale)
    got = notices.flatten_notices(spark, base)
    assert_same(got.where("origin = 'response'"), brute.response_notices(base))
    cols = ["origin", "source_key", "list", "position", "notice_id"]
    assert_same(got.where("origin = 'receipt'"), brute.receipt_notices(base), cols)
    texts = got.where("origin = 'receipt' and notice_id = -1 and text not like 'Row [%'")
    assert texts.where("text not like '%readable%'").count() == 0


def _exact_lines(spark, base):
    t = Tables(spark, base)
    return current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date", "store_number"])


def test_approx_distinct_stores_within_tolerance(spark, sf001):
    got = {(r.cust_number, r.good_number): (r.lines, r.stores)
           for r in approx.approx_distinct_stores_per_good(spark, sf001).collect()}
    lines = _exact_lines(spark, sf001).where("store_number is not null and store_number <> ''")
    exact = lines.groupBy("cust_number", "good_number").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("store_number").alias("s")).collect()
    assert len(exact) == len(got)
    for r in exact:
        n, s = got[(r.cust_number, r.good_number)]
        assert n == r.n
        assert abs(s - r.s) <= (1 if r.s < 20 else 0.05 * r.s)


def test_approx_amount_quantiles_rank_error(spark, sf001):
    lines = _exact_lines(spark, sf001).where("qty is not null and price is not null") \
        .select(F.trunc(F.to_date("bill_date"), "month").alias("m"),
                line_amount(F.col("qty"), F.col("price")).alias("a"))
    by = defaultdict(list)
    for r in lines.collect():
        by[r.m].append(r.a)
    for r in approx.approx_amount_quantiles(spark, sf001).collect():
        vals = sorted(by[r.month])
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters(spark, sf001):
    lines = _exact_lines(spark, sf001)
    per = lines.groupBy(F.to_date("bill_date").alias("day"), "cust_number", "good_number") \
        .count().collect()
    total = defaultdict(int)
    for r in per:
        total[r.day] += r["count"]
    got = {(r.day, r.cust_number, r.good_number)
           for r in approx.heavy_hitter_goods_daily(spark, sf001).collect()}
    for r in per:
        share = r["count"] / total[r.day]
        key = (r.day, r.cust_number, r.good_number)
        if share >= 0.05:
            assert key in got
        if share < 0.04:
            assert key not in got


def test_similar_store_assortments_against_all_pairs(spark, sf001):
    lines = _exact_lines(spark, sf001).where("store_number is not null and store_number <> ''")
    sets = defaultdict(set)
    for r in lines.select("store_number", "cust_number", "good_number").distinct().collect():
        sets[r.store_number].add((r.cust_number, r.good_number))
    stores = sorted(s for s, p in sets.items() if len(p) >= 5)
    truth = {}
    for i, a in enumerate(stores):
        for b in stores[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.7:
                truth[(a, b)] = j
    got = {(r.store_a, r.store_b): r.jaccard
           for r in approx.similar_store_assortments(spark, sf001).collect()}
    for k, j in truth.items():
        if j >= 0.9:
            assert k in got
    for k, j in got.items():
        assert j >= 0.7 and abs(j - truth[k]) <= 0.05


def test_stock_type_classifier_holdout_accuracy(spark, sf001):
    out = insights.stock_type_classifier(spark, sf001).collect()
    assert all(r.predicted in insights.STORAGE_TYPES for r in out)
    hold = [r for r in out if r.holdout]
    assert hold and sum(r.predicted == r.label for r in hold) / len(hold) >= 0.9
