"""Import rules on hand-made requests, one per case of the endpoint's behaviour."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docledger.operators import intake

T0 = dt.datetime(2024, 1, 1, 8, 0)
# Made-up tokens and users for the test, not real credentials.
USERS = [(1, "alice", "tok-a", 0), (2, "bob", "tok-d", 1), (3, "carol", "tok-b", 0)]
GOODS = ["G1", "G2"]


def body(task, details, **kw):
    return json.dumps({"ID": task, "Detail": details}, **kw)


def d(bill="B1", good="G1", qty="5", amount="10.00"):
    return {"BillNo": bill, "GoodNumber": good, "Qty": qty, "Amount": amount}


REQUESTS = [
    (1, None, body("T1", [d()])),                     # no token
    (2, "", body("T2", [d()])),                       # empty token
    (3, "TOK-A", body("T3", [d()])),                  # case differs
    (4, " tok-a", body("T4", [d()])),                 # padded
    (5, "tok-d", body("T5", [d()])),                  # disabled user
    (6, "tok-a", None),                               # null body
    (7, "tok-a", body("T7", [d()])[:-5]),             # truncated
    (8, "tok-a", json.dumps({"ID": "T8"})),           # Detail missing
    (9, "tok-a", json.dumps({"ID": "T9", "Detail": None})),
    (10, "tok-a", json.dumps({"ID": "T10", "Detail": {"BillNo": "x"}})),
    (11, "tok-a", "﻿" + body("T11", [d(), d(bill="B2")], indent=2).replace("\n", "\r\n")),
    (12, "tok-a", body("T12", [])),                   # empty list: ok
    (13, "tok-b", body(None, [d(), None, d(bill="  "), d(qty="1,200"), d(qty="１２"),
                              d(qty="-3"), d(qty="0"), d(amount=None), d(amount=""),
                              d(amount="-1"), d(good="G9"), d(qty=" 7 ", amount=" 2.5 ")])),
    (14, "tok-a", body("   ", [d()])),                # spaces are a valid task id
    (15, "tok-a", body("", [d()])),                   # empty id: generated
    (16, "tok-b", body("T3", [d(good=None)])),        # reused task id, null product
    (17, "tok-a", "{'ID': 'T17', 'Detail': []}"),     # single quotes are not JSON
]


@pytest.fixture(scope="module")
def run(spark):
    users = spark.createDataFrame([(u, n, t, f) for u, n, t, f in USERS],
                                  "user_id bigint, user_name string, token string, forbidden int")
    goods = spark.createDataFrame([(g,) for g in GOODS], "number string")
    reqs = spark.createDataFrame([(i, T0, T0 + dt.timedelta(minutes=i), t, b)
                                  for i, t, b in REQUESTS],
                                 "request_id bigint, sent_at timestamp_ntz, "
                                 "received_at timestamp_ntz, usr_token string, body string")
    r = intake.run_intake(reqs, users, goods)
    summary = {x.request_id: x for x in intake.receipt_summary(r).collect()}
    rows = {(x.request_id, x.row_no): x for x in r.rows.collect()}
    return r, summary, rows


def test_refusals_and_malformed(run):
    _, s, _ = run
    assert [s[i].status for i in (1, 2)] == ["no_token"] * 2
    assert [s[i].status for i in (3, 4, 5)] == ["bad_token"] * 3
    assert [s[i].status for i in (6, 7, 8, 9, 10, 17)] == ["malformed"] * 6
    assert [s[i].result for i in (1, 3, 6)] == [-1, 0, -1]
    for i in range(1, 11):
        assert s[i].task_id is None and s[i].rows_total == 0


def test_bom_crlf_and_empty_batch(run):
    _, s, _ = run
    assert (s[11].status, s[11].result, s[11].rows_staged, s[11].task_id) == ("ok", 1, 2, "T11")
    assert (s[12].status, s[12].result, s[12].rows_total) == ("ok", 1, 0)


def test_row_rules_in_order(run):
    _, s, rows = run
    codes = [rows[(13, n)].code for n in range(1, 13)]
    assert codes == [None, "NULL_ROW", "NO_BILLNO", "BAD_QTY", "BAD_QTY", "BAD_QTY", "BAD_QTY",
                     None, "BAD_AMOUNT", "BAD_AMOUNT", "UNKNOWN_GOOD", None]
    assert (s[13].status, s[13].result, s[13].rows_total, s[13].rows_staged,
            s[13].rows_rejected) == ("rows_failed", -1, 12, 3, 9)
    assert rows[(16, 1)].code == "UNKNOWN_GOOD"


def test_task_ids(run, spark):
    _, s, _ = run
    assert s[14].task_id == "   "
    assert s[13].task_id and s[15].task_id and s[13].task_id != s[15].task_id
    assert s[16].task_id == "T3"
    again = spark.range(1).select(intake.generated_task_id(F.lit(15)).alias("t")).first().t
    assert again == s[15].task_id


def test_receipts_keep_row_order_and_no_tokens(run):
    r, _, _ = run
    rec = {x.request_id: x for x in intake.build_receipts(intake.receipt_summary(r), r.rows)
           .collect()}
    assert [m.Value for m in rec[13].Messages] == [1, 8, 12]
    assert [e.Value for e in rec[13].Errors] == [2, 3, 4, 5, 6, 7, 9, 10, 11]
    assert all("[" in e.Message and "]" in e.Message for e in rec[13].Errors)
    assert rec[3].Result == 0 and rec[3].Value == "" and len(rec[3].Errors) == 1
    assert rec[12].Result == 1 and rec[12].Messages == [] and rec[12].Errors == []
    text = json.dumps([x.asDict(recursive=True) for x in rec.values()])
    assert "tok-" not in text.lower()


def test_accepted_plus_rejected_is_admitted(run):
    r, s, _ = run
    admitted = [x for x in s.values() if x.status in ("ok", "rows_failed")]
    assert sum(x.rows_total for x in admitted) == r.rows.count()
    assert r.staged.count() + r.rejected.count() == r.rows.count()


def test_caller_supplied_rules(spark):
    users = spark.createDataFrame([(1, "alice", "tok-a", 0)],
                                  "user_id bigint, user_name string, token string, forbidden int")
    goods = spark.createDataFrame([("G1",)], "number string")
    reqs = spark.createDataFrame(
        [(1, T0, T0, "tok-a", body("T1", [d(qty="500"), d(qty="5"), d(bill=None)]))],
        "request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "usr_token string, body string")
    limit = ("QTY_LIMIT", "quantity above 48", lambda el, known: el["Qty"].cast("double") > 48)
    r = intake.run_intake(reqs, users, goods, [limit] + intake.RULES)
    codes = [x.code for x in r.rows.orderBy("row_no").collect()]
    # a rule that evaluates to null (no quantity to compare) counts as violated
    assert codes == ["QTY_LIMIT", None, "NO_BILLNO"]


def test_normalize_blanks(spark):
    from docledger.operators.responses import normalize_blanks

    df = spark.createDataFrame([("", "x", 1), (None, "", 2)], "a string, b string, n int")
    assert [tuple(r) for r in normalize_blanks(df).collect()] == [(None, "x", 1), (None, None, 2)]


def test_unreadable_bodies_are_quarantined(run):
    r, _, _ = run
    got = {x.request_id: x.body for x in r.unreadable.collect()}
    assert set(got) == {6, 7, 8, 9, 10, 17}
    assert got[6] is None and got[8] == '{"ID": "T8"}'


def test_text_after_the_object_makes_a_body_malformed(spark):
    from docledger.operators.intake import parse_batches
    bodies = ['{"ID": "T", "Detail": []}', '{"ID": "T", "Detail": []}] junk', '{"ID": "T", "Detail": []} {}',
              '{"ID": "T", "Detail": {}}', "[]", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id int, body string")
    assert [r.body_ok for r in parse_batches(df).orderBy("request_id").collect()] == [True] + [False] * 5


def test_elements_that_are_no_objects_reject_their_row_only(spark):
    from docledger.operators.intake import parse_batches
    df = spark.createDataFrame([('{"ID": 123, "Detail": ["text", null, {"BillNo": "B", "Qty": "1"}]}',)],
                               "body string")
    row = parse_batches(df).first()
    assert row.body_ok and row.task_ref is None  # a number is no task id
    assert [d and tuple(d) for d in row.details] == [(None,) * 4, None, ("B", None, "1", None)]


def test_responses_and_vouchers_need_exactly_one_object(spark):
    from docledger.operators.responses import parse_envelopes
    from docledger.operators.vouchers import parse_vouchers
    docs = spark.createDataFrame([('{"Result": 1}',), ('{"Result": 1} x',), ('{"Result": "?", "Count": 2}',)],
                                 "doc string")
    assert {r.doc: (r.readable, r.env and r.env["Count"]) for r in parse_envelopes(docs).collect()} == {
        '{"Result": 1}': (True, None), '{"Result": 1} x': (False, None), '{"Result": "?", "Count": 2}': (True, 2)}
    bodies = spark.createDataFrame([('{"Entries": []}',), ('{"Entries": []}}',)], "body string")
    assert {r.body: r.readable for r in parse_vouchers(bodies).collect()} == {
        '{"Entries": []}': True, '{"Entries": []}}': False}


def test_received_tables_keep_every_field(spark):
    """The order is made up for this test."""
    from docledger.operators import responses as op
    doc = ('{"Result": 1, "Orders": [{"BillNo": "W1", "Date": "2024/1/5", "AgreedDeliveryDate": "soon", '
           '"ReceiveAddress": {"Receiver": "R", "Contact": "1", "Saler": "", "SalerTel": " "}, '
           '"Entries": [{"Good": {"BarCode": "007", "FreeItem4": "f", "VCode": ""}, "Qty": 2}, {"Qty": 3}]}]}')
    parsed = op.parse_envelopes(spark.createDataFrame([(1, 1, doc)], "file_id bigint, doc_no int, doc string"))
    orders = op.flatten_orders(parsed)
    h = op.order_headers(orders).first()
    assert (h.receiver, h.contact, h.saler, h.saler_tel, h.bad_dates, str(h.order_date)) == \
        ("R", "1", None, " ", 1, "2024-01-05")
    lines = op.order_lines(orders).orderBy("entry_no").collect()
    assert [(x.good_bar_code, x.good_free_item4, x.good_v_code, int(x.qty)) for x in lines] == \
        [("007", "f", None, 2), (None, None, None, 3)]
    assert op.good_copies(parsed).count() == 1  # an entry without a product is no copy
