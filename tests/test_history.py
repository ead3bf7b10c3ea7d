"""Reports as they were known, and the trail of each bill number."""

import os
from collections import defaultdict

import pytest

from docledger.plans import history
from tests import brute
from tests.compare import assert_same, duck_rows
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_as_reported(spark, scale):
    base = os.path.join(data_root(), scale)
    assert_same(history.monthly_sales_as_reported(spark, base), duck_rows(base, history.MONTHLY_SALES_AS_REPORTED_SQL))


def trail(base):
    events = defaultdict(set)
    versions = defaultdict(list)
    for r in brute.table(base, "delivery_orders"):
        versions[r["bill_no"]].append((r["modified_at"], r["order_id"]))
    for bill, rows in versions.items():
        for i, (at, order) in enumerate(sorted(rows)):
            events[bill].add((at, min(i, 1), order))
    for r in brute.table(base, "lookup_requests"):
        events[r["bill_no"]].add((r["requested_at"], 2, r["lookup_id"]))
    for r, _, document in brute.documents(base, "order_copies"):
        for order in (document or {}).get("Orders") or []:
            events[order.get("BillNo")].add((r["received_at"], 3, r["file_id"]))
    for bill, found in events.items():
        before = None
        for step, (at, kind, ref) in enumerate(sorted(found) if bill else [], start=1):
            yield {"bill_no": bill, "step": step, "event": ["issued", "reissued", "lookup", "received"][kind],
                   "happened_at": at, "ref_id": ref, "wait_seconds": before and (at - before) // brute.dt.timedelta(seconds=1)}
            before = at


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_trail(spark, scale):
    base = os.path.join(data_root(), scale)
    assert_same(history.bill_audit_trail(spark, base), list(trail(base)))
