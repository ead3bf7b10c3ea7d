"""Vouchers and orders matched one to one, against a loop over all pairs."""

import datetime as dt
import random

from docledger.operators.matching import match_within_days
from docledger.operators.vouchers import booked_sales
from tests.compare import assert_same


def matched(left, right, days):
    def fit(a, b):
        return None not in (*a[1:], *b[1:]) and a[2:] == b[2:] and 0 <= (b[1] - a[1]).days <= days

    of_left = {a[0]: [b[0] for b in right if fit(a, b)] for a in left}
    of_right = {b[0]: [a[0] for a in left if fit(a, b)] for b in right}
    pairs = {(a, b[0]) for a, b in of_left.items() if len(b) == 1 and len(of_right[b[0]]) == 1}
    yield from ({"left_id": a, "right_id": b, "outcome": "matched", "fits": 1} for a, b in pairs)
    for side, other, fits, done in (("left_id", "right_id", of_left, {p[0] for p in pairs}),
                                    ("right_id", "left_id", of_right, {p[1] for p in pairs})):
        yield from ({side: i, other: None, "outcome": "ambiguous" if f else "open", "fits": len(f)}
                    for i, f in fits.items() if i not in done)


def test_pairs_ambiguous_and_open_rows(spark):
    draw = random.Random(5)

    def rows(first, n):
        return [(first + i, draw.choice([None] + [dt.date(2024, 1, d) for d in range(1, 29)]),
                 draw.choice(["hot"] * 3 + ["a", "b", "", None]), draw.choice([1, 1, 2, 3, None])) for i in range(n)]

    left, right = rows(1, 150), rows(1000, 150)
    frames = [spark.createDataFrame(r, "id long, day date, customer string, revenue int") for r in (left, right)]
    expected = list(matched(left, right, 3))
    assert {r["outcome"] for r in expected} == {"matched", "ambiguous", "open"}
    assert_same(match_within_days(*frames, ["customer", "revenue"], 3), expected)


def test_customer_and_revenue_of_vouchers(spark):
    day = dt.date(2024, 5, 1)
    lines = spark.createDataFrame(
        [(1, day, "1122", "C1", 0), (1, day, "6001", "", 100), (1, day, "6001", "", 20), (1, day, "1001", "", 0),
         (2, day, "1122", "C1", 0), (2, day, "1122", "C2", 0), (2, day, "6001", "", 5), (3, day, "1122", "C1", 7)],
        "voucher_id long, voucher_date date, acct_number string, items string, credit int")
    assert_same(booked_sales(lines), [
        {"voucher_id": 1, "voucher_date": day, "customer": "C1", "revenue": 120},
        {"voucher_id": 2, "voucher_date": day, "customer": None, "revenue": 5}])
