"""Sample documents: a delivery order with five lines, a voucher, three envelopes."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from docledger.functions.decimals import line_amount
from docledger.operators import responses, vouchers
from docledger.operators.measures import measure_columns

# (qty, price, coef, case weight kg, case volume m3) per sample line, all in the
# piece unit; expected amount, cases, weight t, volume m3 (half-even).
LINES = [
    ("525", "3.71", "15", "15", "0.01584", "1947.75", "35", "0.525", "0.5544"),
    ("375", "3.71", "15", "15", "0.01584", "1391.25", "25", "0.375", "0.396"),
    ("15", "4.5", "15", "11.25", "0.01238", "67.50", "1", "0.0112", "0.0124"),
    ("15", "4.5", "15", "11.25", "0.01238", "67.50", "1", "0.0112", "0.0124"),
    ("20", "3.1", "20", "10", "0.012265", "62.00", "1", "0.01", "0.0123"),
]


def test_sample_line_measures(spark):
    dec = "decimal(28,10)"
    df = spark.createDataFrame([l[:5] for l in LINES], "q string, p string, c string, w string, v string")
    c = {k: F.col(k).cast(dec) for k in "qpcwv"}
    m = measure_columns(c["q"], F.lit("piece"), F.lit("piece"), F.lit("case"), c["c"], c["w"],
                        c["v"], F.lit(True))
    got = df.select(line_amount(c["q"], c["p"]).alias("a"), m["cases"].alias("k"),
                    m["weight_t"].alias("w"), m["volume_m3"].alias("v"), m["flagged"].alias("f"))
    rows = got.collect()
    for r, l in zip(rows, LINES):
        assert (r.a, r.k, r.w, r.v, r.f) == (Decimal(l[5]), Decimal(l[6]), Decimal(l[7]),
                                             Decimal(l[8]), False)
    assert sum(r.a for r in rows) == Decimal("3536.00")


def test_unknown_unit_and_zero_coef_are_flagged(spark):
    dec = "decimal(28,10)"
    df = spark.createDataFrame([("box", "15"), ("piece", "0"), ("piece", None)], "u string, c string")
    m = measure_columns(F.lit(10).cast(dec), F.col("u"), F.lit("piece"), F.lit("case"),
                        F.col("c").cast(dec), F.lit(1).cast(dec), F.lit(1).cast(dec), F.lit(True))
    rows = df.select(m["flagged"].alias("f"), m["weight_t"].alias("w")).collect()
    assert [(r.f, r.w) for r in rows] == [(True, None)] * 3


# The sample voucher: debits 5001 + 6700, credits 10000 + 1700.
VOUCHER = {"Head": {"Word": "记", "Number": 0, "Attachment": 7, "Date": "2017-03-15",
                    "TranDate": "2017-03-15", "Reference": "interface"},
           "Entries": [
               {"AcctNumber": "1001", "Debit": 5001.0, "Credit": 0.0, "Currency": "RMB", "Items": ""},
               {"AcctNumber": "1122", "Debit": 6700.0, "Credit": 0.0, "Currency": "RMB",
                "Items": "157"},
               {"AcctNumber": "6001", "Debit": 0.0, "Credit": 10000.0, "Currency": "RMB",
                "Items": ""},
               {"AcctNumber": "2221.01.02", "Debit": 0.0, "Credit": 1700.0, "Currency": "RMB",
                "Items": ""}]}


def _voucher_docs(spark, bodies):
    import datetime as dt
    return spark.createDataFrame(
        [(i, "api", dt.datetime(2017, 3, 16), b) for i, b in enumerate(bodies, start=1)],
        "voucher_id bigint, source string, received_at timestamp_ntz, body string")


def test_voucher_imbalance_and_rollup(spark):
    docs = _voucher_docs(spark, [json.dumps(VOUCHER, ensure_ascii=False), '{"Head": {'])
    lines = vouchers.journal_lines(vouchers.parse_vouchers(docs))
    assert lines.count() == 4
    b = vouchers.balance_by_currency(lines).first()
    assert (b.debit, b.credit, b.difference, b.balanced) == (
        Decimal("11701.00"), Decimal("11700.00"), Decimal("1.00"), False)
    ex = lines.select("credit", F.explode(vouchers.account_prefixes(F.col("acct_number")))
                      .alias("p")).groupBy("p.account").agg(F.sum("credit").alias("c"))
    got = {r.account: r.c for r in ex.collect()}
    for acct in ("2221", "2221.01", "2221.01.02"):
        assert got[acct] == Decimal("1700.00")


def test_sales_entries_balance(spark):
    df = spark.createDataFrame([("10000.00",), ("0.01",), ("12345.67",), ("0.00",)], "r string")
    e = df.select(F.explode(vouchers.sales_entries(F.col("r").cast("decimal(38,2)"), F.lit("C1")))
                  .alias("e"), "r")
    sums = e.groupBy("r").agg(F.sum("e.debit").alias("d"), F.sum("e.credit").alias("c")).collect()
    assert all(x.d == x.c for x in sums)
    first = {(x.r, x.e.acct_number): x.e for x in e.collect()}
    assert first[("10000.00", "2221.01.02")].credit == Decimal("1700.00")
    assert first[("10000.00", "1001")].debit == Decimal("4680.00")
    assert first[("10000.00", "1122")].items == "C1"


# Three envelopes in one file: found (with a demonstration error list),
# refused, and not found with a wrong Count; CRLF line ends and a BOM.
FOUND = {"Result": 1, "Message": [{"ID": 1, "Description": "assigned"}],
         "Error": [{"ID": 0, "Description": "demo"}, {"ID": -1, "Description": "demo"}],
         "Count": 1, "Orders": [{"BillNo": "W2017032802848", "Date": "2017/3/28", "Count": 2,
                                 "Entries": [{"Unit": "bag"}, {"Unit": "bag"}]}]}
REFUSED = {"Result": 0, "Message": [], "Error": [{"ID": 0, "Description": "bad password"}],
           "Count": 0, "Orders": []}
MISSING = {"Result": 1, "Message": [{"ID": 0, "Description": "no such order"}], "Error": [],
           "Count": 1, "Orders": []}


def test_multi_document_response_file(spark):
    import datetime as dt
    text = "﻿" + "\r\n//\r\n".join(json.dumps(x, indent=2) for x in (FOUND, REFUSED, MISSING)) \
        + "\r\n  //  \r\n\r\n{\"Result\": 1, \"Orders\": ["
    files = spark.createDataFrame([(7, "a.json", dt.datetime(2017, 4, 1), text)],
                                  "file_id bigint, file_name string, received_at timestamp_ntz, "
                                  "content string")
    parsed = responses.parse_envelopes(responses.split_documents(files))
    s = {r.doc_no: r for r in responses.document_summary(parsed).collect()}
    assert [s[i].status for i in (1, 2, 3, 4)] == ["ok", "failed", "not_found", "unreadable"]
    assert (s[1].orders, s[1].entries, s[3]["count"], s[3].orders) == (1, 2, 1, 0)
    assert s[4].readable is False and s[4]["count"] is None
    headers = responses.order_headers(responses.flatten_orders(parsed)).first()
    assert str(headers.order_date) == "2017-03-28" and headers.bad_dates == 0


def test_separator_needs_its_own_line(spark):
    import datetime as dt
    # "//" between lone CRs is not on a line of its own, so this stays one
    # (unreadable) document; a tab-indented separator line does split.
    text = '{"Result": 0}\r//\r{"Result": 1}\n\t//\t\n{"Result": 1, "Orders": []}'
    files = spark.createDataFrame([(1, "b.json", dt.datetime(2017, 4, 1), text)],
                                  "file_id bigint, file_name string, received_at timestamp_ntz, "
                                  "content string")
    parsed = responses.parse_envelopes(responses.split_documents(files))
    s = [r.status for r in responses.document_summary(parsed).orderBy("doc_no").collect()]
    assert s == ["unreadable", "not_found"]
