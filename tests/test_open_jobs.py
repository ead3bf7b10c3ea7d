"""Jobs without a fixed output, checked against plain-Python versions of their method."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

from docledger.plans import insights, sales
from tests import brute


def test_demand_forecast_matches_method(spark, sf001):
    got = {(r.cust_number, r.good_number, r.horizon): r
           for r in insights.demand_forecast_weekly(spark, sf001).collect()}
    orders = brute.table(sf001, "delivery_orders")
    cur = {}
    for o in orders:
        k = o["bill_no"]
        if k not in cur or (o["modified_at"], o["order_id"]) > (cur[k]["modified_at"], cur[k]["order_id"]):
            cur[k] = o
    by_id = {o["order_id"]: o for o in cur.values()}
    goods = brute.current_goods(sf001)
    weekly = defaultdict(lambda: defaultdict(float))
    for l in brute.table(sf001, "delivery_lines"):
        o = by_id.get(l["order_id"])
        g = goods.get((l["cust_number"], l["good_number"]))
        if o is None or l["qty"] is None or g is None or not g["coef"]:
            continue
        if l["unit"] == g["min_unit"]:
            p = l["qty"]
        elif l["unit"] == g["main_unit"]:
            p = l["qty"] * g["coef"]
        else:
            continue
        d = o["bill_date"].date()
        weekly[(l["cust_number"], l["good_number"])][d - dt.timedelta(days=d.weekday())] += float(p)
    last = max(w for s in weekly.values() for w in s)
    for key, s in weekly.items():
        first = min(s)
        n = (last - first).days // 7 + 1
        series = [s.get(first + dt.timedelta(weeks=i), 0.0) for i in range(n)]
        level = sum(series[-4:]) / len(series[-4:])
        prev = series[-8:-4]
        trend = (level - sum(prev) / len(prev)) / 4 if prev else 0.0
        for h in range(1, 5):
            r = got[key + (h,)]
            assert r.history_weeks == n
            assert abs(r.forecast_pieces - max(0.0, level + 0.5 * trend * h)) < 1e-6
            assert r.week == last + dt.timedelta(weeks=h)


def test_retailer_codes_from_lines(spark, sf001):
    got = {r.line_id: r.retailer_good_number
           for r in sales.map_retailer_goods(spark, sf001).collect()}
    orders = {o["order_id"]: o for o in brute.table(sf001, "delivery_orders")}
    lines = [l for l in brute.table(sf001, "delivery_lines") if l["order_id"] in orders]
    counts = defaultdict(Counter)
    for l in lines:
        code = l["supermarket_good_number"]
        if code is not None and code.strip() != "":
            key = (orders[l["order_id"]]["supermarket_number"], l["cust_number"], l["good_number"])
            counts[key][code] += 1
    assert len(got) == len(lines)
    for l in lines:
        key = (orders[l["order_id"]]["supermarket_number"], l["cust_number"], l["good_number"])
        c = counts.get(key)
        want = "" if not c else sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        assert got[l["line_id"]] == want


def test_anomaly_scores_flag_injected_vouchers(spark, tmp_path):
    # Made-up vouchers for the test: ordinary sales postings plus one with a
    # huge amount, one with an unseen account pattern and one posted late.
    base = str(tmp_path)
    import pyarrow as pa
    import pyarrow.parquet as pq

    def body(amount, accts=("1001", "6001"), date="2024-03-01"):
        entries = [{"AcctNumber": accts[0], "Debit": amount, "Credit": 0, "Currency": "RMB", "Items": ""},
                   {"AcctNumber": accts[1], "Debit": 0, "Credit": amount, "Currency": "RMB", "Items": ""}]
        return json.dumps({"Head": {"Word": "记", "Number": 0, "Date": date}, "Entries": entries})

    rows = []
    for i in range(200):
        rows.append((i, "api", dt.datetime(2024, 3, 1, 12), body(100 + (i % 17))))
    rows.append((900, "api", dt.datetime(2024, 3, 1, 12), body(10_000_000)))
    rows.append((901, "api", dt.datetime(2024, 3, 1, 12), body(110, ("5602", "2241"))))
    rows.append((902, "api", dt.datetime(2024, 9, 1, 12), body(110)))
    rows.append((903, "api", dt.datetime(2024, 3, 1, 12), "{not json"))
    t = pa.table({"voucher_id": [r[0] for r in rows], "source": [r[1] for r in rows],
                  "received_at": pa.array([r[2] for r in rows], pa.timestamp("us")),
                  "body": [r[3] for r in rows]})
    pq.write_table(t, os.path.join(base, "voucher_docs.parquet"))
    pq.write_table(pa.table({"acct_id": [1], "number": ["1001"]}), os.path.join(base, "accounts.parquet"))
    got = {r.voucher_id: r for r in insights.voucher_anomaly_scores(spark, base).collect()}
    assert 903 not in got and len(got) == 203
    assert "amount" in got[900].reasons
    assert "account_pattern" in got[901].reasons
    assert "posting_delay" in got[902].reasons
    top = sorted(got.values(), key=lambda r: -r.score)[:3]
    assert {r.voucher_id for r in top} == {900, 901, 902}
    assert all(not got[i].reasons for i in range(200))


def test_similar_stores_on_planted_pairs(spark, tmp_path):
    # Made-up orders: stores with random assortments plus planted pairs whose
    # product sets overlap with Jaccard 1.0, 0.91 and 0.75.
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    rnd = random.Random(3)
    products = [f"P{i:04d}" for i in range(400)]
    sets = {f"S{i:03d}": set(rnd.sample(products, rnd.randint(5, 40))) for i in range(60)}
    base20 = set(rnd.sample(products, 20))
    sets["A1"], sets["A2"] = set(base20), set(base20)
    sets["B1"], sets["B2"] = set(base20) | {"X1"}, set(base20) | {"X2"}          # 20/22
    sets["C1"], sets["C2"] = set(list(base20)[:18]) | {"Y1", "Y2", "Y3"}, set(list(base20)[:18]) | {"Z1", "Z2", "Z3"}
    sets["T1"] = {"Q1", "Q2", "Q3"}  # too few products: left out
    orders, lines = [], []
    oid, lid = 1, 1
    t0 = dt.datetime(2024, 1, 1)
    for s, ps in sets.items():
        for k, p in enumerate(sorted(ps)):
            if k % 7 == 0:
                orders.append((oid, f"W{oid:08d}", t0, "CUST", s, t0))
                oid += 1
            lines.append((lid, oid - 1, "CUST", p))
            lid += 1
    pq.write_table(pa.table({
        "order_id": [o[0] for o in orders], "bill_no": [o[1] for o in orders],
        "bill_date": pa.array([o[2] for o in orders], pa.timestamp("us")),
        "customer_number": [o[3] for o in orders], "store_number": [o[4] for o in orders],
        "modified_at": pa.array([o[5] for o in orders], pa.timestamp("us"))}),
        os.path.join(str(tmp_path), "delivery_orders.parquet"))
    pq.write_table(pa.table({
        "line_id": [l[0] for l in lines], "order_id": [l[1] for l in lines],
        "cust_number": [l[2] for l in lines], "good_number": [l[3] for l in lines]}),
        os.path.join(str(tmp_path), "delivery_lines.parquet"))
    from docledger.plans import approx

    got = {(r.store_a, r.store_b): r.jaccard
           for r in approx.similar_store_assortments(spark, str(tmp_path)).collect()}
    names = sorted(s for s, p in sets.items() if len(p) >= 5)
    truth = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            truth[(a, b)] = j
    for k, j in truth.items():
        if j >= 0.9:
            assert k in got
    assert ("A1", "A2") in got and ("B1", "B2") in got
    for k, j in got.items():
        assert j >= 0.7 and abs(j - truth[k]) < 1e-9
