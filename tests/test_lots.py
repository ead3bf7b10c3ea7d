"""Lots served first in, first out, against a plain loop over lines and lots."""

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from docledger.functions.decimals import share_of
from docledger.operators import lots
from docledger.plans import stock
from tests import brute
from tests.compare import assert_same

Q4, Q2 = Decimal("0.0001"), Decimal("0.01")


def rounded(value, places):
    with localcontext() as c:
        c.prec = 80
        return value.quantize(places, rounding=ROUND_HALF_EVEN)


def served(lot_rows, take_rows):
    """(take, lot or None, pieces); rows are (product, day, order, pieces)."""
    left = defaultdict(list)
    for lot in sorted(lot_rows, key=lambda r: r[:3]):
        left[lot[0]].append([lot, lot[3]])
    for take in sorted(take_rows, key=lambda r: r[:3]):
        want = take[3]
        for entry in left[take[0]]:
            if entry[0][1] <= take[1] and entry[1] > 0 and want > 0:
                got = min(want, entry[1])
                entry[1] -= got
                want -= got
                yield take, entry[0], got
        if want > 0:
            yield take, None, want


@pytest.mark.parametrize("stretch", [3, 10_000])
def test_deadlines_shortages_and_a_hot_product(spark, monkeypatch, stretch):
    monkeypatch.setattr(lots, "STRETCH", stretch)
    draw = random.Random(stretch)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=draw.randint(0, 12))
    make = lambda n: [(draw.choice("aaaaabcd"), day(), i, Decimal(draw.choice([1, 1, 2, 5, 40, "0.5"]))) for i in range(n)]
    lot_rows, take_rows = make(150) + [("only lots", day(), 1, Decimal(3))], make(170) + [("only takes", day(), 1, Decimal(3))]
    frames = [spark.createDataFrame(r, "product string, day date, no int, pieces decimal(38,4)") for r in (lot_rows, take_rows)]
    found = lots.first_in_first_out(*frames, ["no"], ["no"]).select(
        "take.product", F.col("take.no").alias("take"), F.col("lot.no").alias("lot"), "pieces")
    assert_same(found, [{"product": t[0], "take": t[2], "lot": lot and lot[2], "pieces": p}
                        for t, lot, p in served(lot_rows, take_rows)])


def test_rows_are_placed_once(spark):
    day, schema = dt.date(2024, 1, 1), "product string, day date, no int, pieces decimal(38,4), note string"
    # made-up rows: some come twice, some have no product or day
    lot_rows = [("a", day, 1, Decimal(2), "x")] * 2 + [(None, day, 2, Decimal(5), "y"), ("b", None, 3, Decimal(5), "z")]
    take_rows = [("a", day, 1, Decimal(3), None)] * 2 + [(None, day, 2, Decimal(1), "v"), ("b", None, 3, Decimal(1), "w")]
    found = lots.first_in_first_out(spark.createDataFrame(lot_rows, schema), spark.createDataFrame(take_rows, schema), ["no"], ["no"],
                                    ["note"], ["product", "no"])
    assert not re.search(r"hashpartitioning\(product#\d+, day", found._jdf.queryExecution().executedPlan().toString())
    assert sorted(map(tuple, found.select("take.*", "lot.*", "pieces").collect()), key=str) == [
        ("a", 1, "x", Decimal(1)), ("a", 1, "x", Decimal(1)), ("a", 1, "x", Decimal(2)), ("a", 1, None, Decimal(2))]


def traced(base):
    _, rows = brute.import_stock_in(base)
    lot_rows = [(r["element"]["GoodNumber"], r["received_at"].date(), (r["received_at"], r["request_id"], r["row_no"]),
                 rounded(Decimal(r["element"]["Qty"].strip()), Q4), r["element"]) for r in rows if r["code"] is None]
    current = {}
    for o in brute.table(base, "delivery_orders"):
        if o["bill_no"] not in current or (o["modified_at"], o["order_id"]) > current[o["bill_no"]][:2]:
            current[o["bill_no"]] = (o["modified_at"], o["order_id"], o)
    by_id, goods, take_rows = {o[1]: o[2] for o in current.values()}, brute.current_goods(base), []
    for line in brute.table(base, "delivery_lines"):
        order, good = by_id.get(line["order_id"]), goods.get((line["cust_number"], line["good_number"]))
        if order and good and line["qty"] is not None and good["coef"] and line["unit"] is not None \
                and line["unit"] in (good["min_unit"], good["main_unit"]):
            pieces = rounded(line["qty"] * (1 if line["unit"] == good["min_unit"] else good["coef"]), Q4)
            take_rows.append((line["good_number"], order["bill_date"].date(), (order["order_id"], line["entry_seq"], line["line_id"]),
                              pieces, line, order))
    return served([r for r in lot_rows if r[3] > 0], [r for r in take_rows if r[3] > 0])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_lines_trace_back_to_stock(spark, folder, request):
    base = request.getfixturevalue(folder)
    expected, months = [], defaultdict(lambda: [Decimal(0)] * 4)
    for take, lot, pieces in traced(base):
        line, order = take[4:]
        expected.append(dict(line_id=line["line_id"], request_id=lot and lot[2][1], row_no=lot and lot[2][2], good_number=take[0],
                             lot_bill_no=lot and lot[4]["BillNo"].strip(), store_number=order["store_number"], pieces=pieces))
        sums = months[take[0], take[1].replace(day=1)]
        sums[0] += pieces
        if lot and lot[4].get("Amount") is not None and line["price"] is not None:
            sums[1] += pieces
            sums[2] += rounded(rounded(line["qty"] * line["price"], Q2) * pieces / take[3], Q2)
            sums[3] += rounded(Decimal(lot[4]["Amount"].strip()) * pieces / lot[3], Q2)
    assert_same(stock.trace_stock_lots(spark, base), expected)
    assert_same(stock.gross_margin_monthly(spark, base), [
        dict(good_number=g, month=m, pieces=p, valued_pieces=v, sales=s, cost=c, margin=s - c) for (g, m), (p, v, s, c) in months.items()])


def test_shares_are_rounded_once(spark):
    rows = [("0.05", "1", "2"), ("0.15", "1", "2"), ("0.01", "1", "3"), ("12345678901234567890.12", "0.3333", "99999999999.9999"),
            ("-0.05", "1", "2"), ("7", "2", "3"), ("1", "0.0001", "0.0003")]
    numbers = [tuple(map(Decimal, r)) for r in rows]
    found = spark.createDataFrame(numbers, "a decimal(38,4), p decimal(38,4), w decimal(38,4)").select("a", share_of(F.col("a"), F.col("p"), F.col("w")))
    with localcontext() as c:
        c.prec = 80
        expected = {a: rounded(a * p / w, Q2) for a, p, w in numbers if a > 0}
    assert {a: s for a, s in found.collect() if a > 0} == expected
    assert spark.range(1).select(share_of(F.lit("9" * 36).cast("decimal(38,2)"), F.lit(1), F.lit(2))).first()[0] is None
