"""Plain-Python restatements of the document rules, used as test oracles.

They read the Parquet tables with pyarrow and parse JSON with the standard
library, independently of the Spark code under test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
SEP = re.compile(r"^[^\S\n]*//[^\S\n]*$", re.M)
Q2 = Decimal("0.01")
Q4 = Decimal("0.0001")


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def load_object(text):
    """The JSON object in ``text`` (BOM and outer white space dropped), else None."""
    if text is None:
        return None
    s = text[1:] if text.startswith("﻿") else text
    try:
        o = json.loads(s.strip(), parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def parse_date(s, fmts):
    if not isinstance(s, str):
        return None
    for f in fmts:
        try:
            return dt.datetime.strptime(s, f).date()
        except ValueError:
            pass
    return None


def two(x):
    return None if x is None else Decimal(x).quantize(Q2)


# ---------------------------------------------------------------- vouchers

def journal(base: str) -> list[dict]:
    seen, out = set(), []
    for r in table(base, "voucher_docs"):
        if r["voucher_id"] in seen:
            continue
        seen.add(r["voucher_id"])
        o = load_object(r["body"])
        if o is None:
            continue
        head = o.get("Head") or {}
        date = head.get("Date")
        vdate = None
        if isinstance(date, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", date):
            vdate = parse_date(date, ["%Y-%m-%d"])
        for i, e in enumerate(o.get("Entries") or [], start=1):
            d, c = two(e.get("Debit")), two(e.get("Credit"))
            out.append(dict(voucher_id=r["voucher_id"], entry_no=i, word=head.get("Word"),
                            number=None if head.get("Number") is None else int(head["Number"]),
                            voucher_date=vdate, acct_number=e.get("AcctNumber"),
                            currency=e.get("Currency"), items=e.get("Items"), debit=d, credit=c,
                            net=None if d is None or c is None else d - c,
                            received_at=r["received_at"]))
    return out


def check_voucher_balance(base):
    g = defaultdict(lambda: dict(entries=0, debit=None, credit=None, two_sided=0))
    add = lambda a, b: b if a is None else (a if b is None else a + b)
    for l in journal(base):
        k = (l["voucher_id"], l["currency"])
        x = g[k]
        x["entries"] += 1
        x["debit"] = add(x["debit"], l["debit"])
        x["credit"] = add(x["credit"], l["credit"])
        x["two_sided"] += int(bool(l["debit"]) and bool(l["credit"]))
    out = []
    for (v, c), x in g.items():
        diff = None if x["debit"] is None or x["credit"] is None else x["debit"] - x["credit"]
        out.append(dict(voucher_id=v, currency=c, entries=x["entries"], debit=x["debit"],
                        credit=x["credit"], difference=diff, two_sided=x["two_sided"],
                        balanced=None if diff is None else diff == 0))
    return out


def rollup_accounts(base):
    g = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for l in journal(base):
        if l["voucher_date"] is None or l["acct_number"] is None:
            continue
        parts = l["acct_number"].split(".")
        month = l["voucher_date"].replace(day=1)
        for k in range(1, len(parts) + 1):
            x = g[(".".join(parts[:k]), k, l["currency"], month)]
            x[0] += 1
            x[1] += l["debit"] or 0
            x[2] += l["credit"] or 0
    return [dict(account=a, level=k, currency=c, month=m, lines=x[0], debit=x[1], credit=x[2],
                 net=x[1] - x[2]) for (a, k, c, m), x in g.items()]


def account_running_balance(base):
    groups = defaultdict(list)
    for l in journal(base):
        if l["voucher_date"] is not None:
            groups[(l["acct_number"], l["currency"])].append(l)
    out = []
    for rows in groups.values():
        bal = Decimal(0)
        for l in sorted(rows, key=lambda r: (r["voucher_date"], r["voucher_id"], r["entry_no"])):
            bal += (l["debit"] or 0) - (l["credit"] or 0)
            out.append(dict(voucher_id=l["voucher_id"], entry_no=l["entry_no"],
                            acct_number=l["acct_number"], currency=l["currency"],
                            voucher_date=l["voucher_date"], balance=bal))
    return out


def fifo_receivable_settlement(base):
    groups = defaultdict(list)
    for l in journal(base):
        a = l["acct_number"]
        if l["voucher_date"] is None or a is None or not (a == "1122" or a.startswith("1122.")):
            continue
        groups[(l["items"], l["currency"])].append(l)
    out = []
    for rows in groups.values():
        paid = sum((-l["net"] for l in rows if l["net"] is not None and l["net"] < 0), Decimal(0))
        for l in sorted((r for r in rows if r["net"] is not None and r["net"] > 0),
                        key=lambda r: (r["voucher_date"], r["voucher_id"], r["entry_no"])):
            s = min(l["net"], paid)
            paid -= s
            out.append(dict(voucher_id=l["voucher_id"], entry_no=l["entry_no"], items=l["items"],
                            currency=l["currency"], voucher_date=l["voucher_date"],
                            amount=l["net"], settled=s, open=l["net"] - s))
    return out


# ---------------------------------------------------------------- responses

def documents(base, name="order_responses"):
    seen = set()
    for r in table(base, name):
        if r["file_id"] in seen:
            continue
        seen.add(r["file_id"])
        content = r["content"]
        content = content[1:] if content.startswith("﻿") else content
        docs = [d for d in SEP.split(content) if d.strip() != ""]
        for i, d in enumerate(docs, start=1):
            yield r, i, load_object(d)


def ingest_order_responses(base):
    out = []
    for r, i, o in documents(base):
        if o is None:
            out.append(dict(file_id=r["file_id"], doc_no=i, readable=False, status="unreadable",
                            count=None, orders=None, entries=None))
            continue
        orders = o.get("Orders") or []
        res = o.get("Result")
        status = "failed" if res != 1 else ("not_found" if not orders else "ok")
        out.append(dict(file_id=r["file_id"], doc_no=i, readable=True, status=status,
                        count=None if o.get("Count") is None else int(o["Count"]),
                        orders=len(orders),
                        entries=sum(len(x.get("Entries") or []) for x in orders)))
    return out


def he(n: Decimal, places: Decimal) -> Decimal:
    return n.quantize(places, rounding=ROUND_HALF_EVEN)


def reconcile_orders(base):
    out = []
    for r, i, o in documents(base):
        if o is None:
            continue
        for k, order in enumerate(o.get("Orders") or [], start=1):
            entries = order.get("Entries") or []
            acc = dict(sa=[], ca=[], sw=[], cw=[], sv=[], cv=[])
            differing = 0
            for e in entries:
                g = e.get("Good") or {}
                qty, price = e.get("Qty"), e.get("Price")
                amount = he(qty * price, Q2) if qty is not None and price is not None else None
                coef = g.get("Coef")
                unit = e.get("Unit")
                kind = "min" if unit is not None and unit == g.get("MinUnit") else (
                    "main" if unit is not None and unit == g.get("MainUnit") else None)
                flagged = kind is None or coef is None or coef == 0 or not g
                w = v = None
                if not flagged and qty is not None:
                    cases = qty / coef if kind == "min" else qty
                    mw, mv = g.get("MainUnitWeight"), g.get("MainUnitV")
                    if kind == "min":
                        w = None if mw is None else he(qty * mw / (coef * 1000), Q4)
                        v = None if mv is None else he(qty * mv / coef, Q4)
                    else:
                        w = None if mw is None else he(qty * mw / 1000, Q4)
                        v = None if mv is None else he(qty * mv, Q4)
                d = (e.get("Amount") != amount or e.get("W") != w or e.get("V") != v or flagged)
                differing += int(d)
                for key, val in (("sa", e.get("Amount")), ("ca", amount), ("sw", e.get("W")),
                                 ("cw", w), ("sv", e.get("V")), ("cv", v)):
                    if val is not None:
                        acc[key].append(val)
            s = lambda key, q: he(sum(acc[key], Decimal(0)), q) if acc[key] else None
            out.append(dict(file_id=r["file_id"], doc_no=i, order_no=k, entries=len(entries),
                            count_ok=order.get("Count") == len(entries),
                            stated_amount=s("sa", Q2), calc_amount=s("ca", Q2),
                            stated_w=s("sw", Q4), calc_w=s("cw", Q4), stated_v=s("sv", Q4),
                            calc_v=s("cv", Q4), differing_entries=differing))
    return out


# ---------------------------------------------------------------- lookups

def serve_order_lookups(base):
    users = table(base, "erp_users")
    valid = {u["token"] for u in users if u["forbidden"] == 0 and u["token"] is not None}
    by_bill = defaultdict(list)
    for o in table(base, "delivery_orders"):
        by_bill[o["bill_no"]].append(o["order_id"])
    out = {}
    for r in table(base, "lookup_requests"):
        if r["lookup_id"] in out:
            continue
        if r["usr_token"] not in valid:
            out[r["lookup_id"]] = dict(lookup_id=r["lookup_id"], status="failed", result=0,
                                       order_count=0, order_ids=[])
            continue
        ids = sorted(by_bill.get(r["bill_no"], [])) if r["bill_no"] is not None else []
        out[r["lookup_id"]] = dict(lookup_id=r["lookup_id"], status="ok" if ids else "not_found",
                                   result=1, order_count=len(ids), order_ids=ids)
    return list(out.values())


# ---------------------------------------------------------------- intake

def import_stock_in(base):
    users = table(base, "erp_users")
    valid = {u["token"] for u in users if u["forbidden"] == 0 and u["token"] is not None}
    goods = {g["number"] for g in table(base, "goods")}
    out, rows = [], []
    for r in table(base, "intake_requests"):
        tok = r["usr_token"]
        base_row = dict(request_id=r["request_id"], task_id=None, rows_total=0, rows_staged=0,
                        rows_rejected=0)
        if tok is None or tok == "":
            out.append(dict(base_row, status="no_token", result=-1))
            continue
        if tok not in valid:
            out.append(dict(base_row, status="bad_token", result=0))
            continue
        o = load_object(r["body"])
        if o is None or not isinstance(o.get("Detail"), list):
            out.append(dict(base_row, status="malformed", result=-1))
            continue
        rejected = 0
        for i, e in enumerate(o["Detail"], start=1):
            code = None
            if e is None:
                code = "NULL_ROW"
            elif e.get("BillNo") is None or e["BillNo"].strip() == "":
                code = "NO_BILLNO"
            elif e.get("Qty") is None or not DEC.fullmatch(e["Qty"].strip()) \
                    or Decimal(e["Qty"].strip()) <= 0:
                code = "BAD_QTY"
            elif e.get("Amount") is not None and (not DEC.fullmatch(e["Amount"].strip())
                                                  or Decimal(e["Amount"].strip()) < 0):
                code = "BAD_AMOUNT"
            elif e.get("GoodNumber") not in goods:
                code = "UNKNOWN_GOOD"
            rejected += code is not None
            rows.append(dict(request_id=r["request_id"], row_no=i, code=code,
                             received_at=r["received_at"], element=e))
        n = len(o["Detail"])
        tid = o.get("ID")
        out.append(dict(request_id=r["request_id"], status="rows_failed" if rejected else "ok",
                        result=-1 if rejected else 1,
                        task_id=tid if isinstance(tid, str) and tid != "" else "<generated>",
                        rows_total=n, rows_staged=n - rejected, rows_rejected=rejected))
    return out, rows


def stock_in_bills(base):
    _, rows = import_stock_in(base)
    recv = {r["request_id"]: r["received_at"] for r in table(base, "intake_requests")}
    g = defaultdict(lambda: dict(rows=0, req=set(), goods=set(), qty=Decimal(0), amount=None,
                                 times=[]))
    for r in rows:
        if r["code"] is not None:
            continue
        e = r["element"]
        x = g[e["BillNo"].strip()]
        x["rows"] += 1
        x["req"].add(r["request_id"])
        if e.get("GoodNumber") is not None:
            x["goods"].add(e["GoodNumber"])
        x["qty"] += Decimal(e["Qty"].strip())
        if e.get("Amount") is not None:
            x["amount"] = (x["amount"] or Decimal(0)) + Decimal(e["Amount"].strip())
        x["times"].append(recv[r["request_id"]])
    return [dict(bill_no=b, rows=x["rows"], requests=len(x["req"]), goods=len(x["goods"]),
                 qty=x["qty"].quantize(Q4), amount=None if x["amount"] is None else x["amount"].quantize(Q2),
                 first_received=min(x["times"]), last_received=max(x["times"]))
            for b, x in g.items()]


# ---------------------------------------------------------------- more intake

def month(d):
    return (d.date() if isinstance(d, dt.datetime) else d).replace(day=1)


def batch_duplicate_rows(base):
    out = []
    for r in table(base, "intake_requests"):
        o = load_object(r["body"])
        if o is None or not isinstance(o.get("Detail"), list):
            continue
        first = {}
        for i, e in enumerate(o["Detail"], start=1):
            if e is None:
                continue
            k = tuple(e.get(f) for f in ("BillNo", "GoodNumber", "Qty", "Amount"))
            if k in first:
                out.append(dict(request_id=r["request_id"], row_no=i, first_row_no=first[k]))
            else:
                first[k] = i
    return out


def intake_daily_summary(base):
    summary, _ = import_stock_in(base)
    recv = {r["request_id"]: r["received_at"] for r in table(base, "intake_requests")}
    g = defaultdict(lambda: [0, 0, 0])
    for s in summary:
        x = g[(recv[s["request_id"]].date(), s["status"])]
        x[0] += 1
        x[1] += s["rows_staged"]
        x[2] += s["rows_rejected"]
    return [dict(day=d, status=st, requests=x[0], rows_staged=x[1], rows_rejected=x[2])
            for (d, st), x in g.items()]


def rejection_reasons_monthly(base):
    _, rows = import_stock_in(base)
    total = Counter(month(r["received_at"]) for r in rows)
    g = defaultdict(lambda: [0, set()])
    for r in rows:
        if r["code"]:
            x = g[(month(r["received_at"]), r["code"])]
            x[0] += 1
            x[1].add(r["request_id"])
    return [dict(month=m, code=c, rows=x[0], requests=len(x[1]), share=x[0] / total[m])
            for (m, c), x in g.items()]


def task_id_reuse(base):
    g = defaultdict(list)
    for r in table(base, "intake_requests"):
        o = load_object(r["body"])
        if o is not None and isinstance(o.get("ID"), str) and o["ID"] != "":
            g[o["ID"]].append((r["received_at"], r["request_id"]))
    return [dict(task_id=t, requests=len(v), first_request_id=min(v)[1], last_request_id=max(v)[1])
            for t, v in g.items() if len(v) >= 2]


def top_importers_monthly(base):
    summary, _ = import_stock_in(base)
    reqs = {r["request_id"]: r for r in table(base, "intake_requests")}
    owner = {}
    for u in table(base, "erp_users"):
        if u["forbidden"] == 0 and u["token"] is not None:
            owner[u["token"]] = min(owner.get(u["token"], u["user_id"]), u["user_id"])
    g = defaultdict(lambda: [0, 0])
    for s in summary:
        if s["status"] not in ("ok", "rows_failed"):
            continue
        r = reqs[s["request_id"]]
        x = g[(month(r["received_at"]), owner[r["usr_token"]])]
        x[0] += 1
        x[1] += s["rows_staged"]
    by_month = defaultdict(list)
    for (m, u), x in g.items():
        by_month[m].append((-x[1], u, x[0], x[1]))
    out = []
    for m, v in by_month.items():
        for rank, (_, u, n, staged) in enumerate(sorted(v)[:5], start=1):
            out.append(dict(month=m, rank=rank, user_id=u, requests=n, rows_staged=staged))
    return out


# ---------------------------------------------------------------- more responses

def count_mismatches(base):
    out = []
    for r, i, o in documents(base):
        if o is None:
            continue
        orders = o.get("Orders") or []
        c = o.get("Count")
        if c is None or int(c) != len(orders):
            out.append(dict(file_id=r["file_id"], doc_no=i, order_no=0, level="envelope",
                            stated=None if c is None else int(c), actual=len(orders)))
        for k, od in enumerate(orders, start=1):
            c = od.get("Count")
            n = len(od.get("Entries") or [])
            if c is None or int(c) != n:
                out.append(dict(file_id=r["file_id"], doc_no=i, order_no=k, level="order",
                                stated=None if c is None else int(c), actual=n))
    return out


def late_responses(base):
    latest, recv = {}, {}
    for r, i, o in documents(base):
        recv[r["file_id"]] = r["received_at"]
        if o is None:
            continue
        for od in o.get("Orders") or []:
            d = parse_date(od.get("Date"), ["%Y/%m/%d", "%Y-%m-%d"])
            if d is not None and (r["file_id"] not in latest or d > latest[r["file_id"]]):
                latest[r["file_id"]] = d
    out = []
    for f, d in latest.items():
        t = recv[f]
        if t > dt.datetime.combine(d, dt.time()) + dt.timedelta(days=30):
            out.append(dict(file_id=f, latest_order_date=d, received_at=t,
                            days_late=(t.date() - d).days))
    return out


def response_status_daily(base):
    g = defaultdict(lambda: [0, 0])
    recv = {}
    for r, i, o in documents(base):
        recv[(r["file_id"], i)] = r["received_at"]
    for d in ingest_order_responses(base):
        x = g[(recv[(d["file_id"], d["doc_no"])].date(), d["status"])]
        x[0] += 1
        x[1] += d["orders"] or 0
    return [dict(day=k[0], status=k[1], documents=x[0], orders=x[1]) for k, x in g.items()]


GOOD_FIELDS = ["Number", "Name", "Model", "BarCode", "CustCode", "VCode", "MainUnit", "MinUnit",
               "Coef", "MainUnitWeight", "MainUnitV", "CustNumber", "CustName", "MinPrice",
               "StockType", "FreeItem1", "FreeItem2", "FreeItem3", "FreeItem4"]


def good_copies(base):
    for r, i, o in documents(base):
        if o is None:
            continue
        for od in o.get("Orders") or []:
            for e in od.get("Entries") or []:
                yield e.get("Good") or {}


def extract_dimensions(base):
    g = defaultdict(list)
    for c in good_copies(base):
        g[(c.get("CustNumber"), c.get("Number"))].append(c)
    out = []
    for (cust, num), cs in g.items():
        variants = {tuple(c.get(f) for f in GOOD_FIELDS) for c in cs}
        names = Counter(c.get("Name") for c in cs)
        best = sorted(names.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0][0]
        out.append(dict(cust_number=cust, number=num, copies=len(cs), variants=len(variants),
                        conflicting=len(variants) > 1, name=best))
    return out


def current_goods(base):
    cur = {}
    for gd in table(base, "goods"):
        k = (gd["cust_number"], gd["number"])
        if k not in cur or (gd["updated_at"], gd["good_id"]) > (cur[k]["updated_at"], cur[k]["good_id"]):
            cur[k] = gd
    return cur


def embedded_vs_master(base):
    cur = current_goods(base)
    g = defaultdict(lambda: [0, 0, 0, 0, 0])
    for c in good_copies(base):
        k = (c.get("CustNumber"), c.get("Number"))
        x = g[k]
        x[0] += 1
        m = cur.get(k)
        if m is None:
            continue
        for j, (a, b) in enumerate((("Name", "name"), ("Coef", "coef"),
                                    ("MainUnitWeight", "main_unit_weight"),
                                    ("MainUnitV", "main_unit_v")), start=1):
            if m[b] is None or c.get(a) is None or c.get(a) != m[b]:
                x[j] += 1
    return [dict(cust_number=k[0], number=k[1], in_master=k in cur, copies=x[0], name_diff=x[1],
                 coef_diff=x[2], weight_diff=x[3], volume_diff=x[4]) for k, x in g.items()]


# ---------------------------------------------------------------- more lookups

def lookup_hit_rate_daily(base):
    when = {r["lookup_id"]: r["requested_at"] for r in table(base, "lookup_requests")}
    g = defaultdict(Counter)
    for a in serve_order_lookups(base):
        g[when[a["lookup_id"]].date()][a["status"]] += 1
    out = []
    for d, c in g.items():
        adm = c["ok"] + c["not_found"]
        out.append(dict(day=d, lookups=sum(c.values()), failed=c["failed"],
                        not_found=c["not_found"], ok=c["ok"], hit_rate=c["ok"] / adm if adm else None))
    return out


def suggest_bill_numbers(base):
    import unicodedata

    norm = lambda s: unicodedata.normalize("NFKC", s).strip().upper()
    bills = {o["bill_no"] for o in table(base, "delivery_orders")}
    full, cut = defaultdict(set), defaultdict(set)
    for b in bills:
        n = norm(b)
        full[n].add(b)
        if n:
            cut[n[:-1]].add(b)
    req = {r["lookup_id"]: r["bill_no"] for r in table(base, "lookup_requests")}
    out = []
    for a in serve_order_lookups(base):
        b = req[a["lookup_id"]]
        if a["status"] != "not_found" or b is None:
            continue
        n = norm(b)
        for x in full.get(n, ()):
            out.append(dict(lookup_id=a["lookup_id"], bill_no=x, kind="normalized"))
        for x in cut.get(n, set()) - full.get(n, set()):
            out.append(dict(lookup_id=a["lookup_id"], bill_no=x, kind="truncated"))
    return out


# ---------------------------------------------------------------- more ledger

def trial_balance_monthly(base):
    g = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for l in journal(base):
        if l["voucher_date"] is None:
            continue
        x = g[(l["acct_number"], l["currency"], l["voucher_date"].replace(day=1))]
        x[0] += l["debit"] or 0
        x[1] += l["credit"] or 0
    out = []
    by = defaultdict(list)
    for (a, c, m), x in g.items():
        by[(a, c)].append((m, x))
    for (a, c), v in by.items():
        opening = Decimal(0)
        for m, (d, k) in sorted(v, key=lambda t: t[0]):
            out.append(dict(account=a, currency=c, month=m, opening=opening, debit=d, credit=k,
                            closing=opening + d - k))
            opening += d - k
    return out


def voucher_heads(base):
    seen, out = set(), []
    for r in table(base, "voucher_docs"):
        if r["voucher_id"] in seen:
            continue
        seen.add(r["voucher_id"])
        o = load_object(r["body"])
        if o is None:
            continue
        h = o.get("Head") or {}
        d = h.get("Date")
        vd = parse_date(d, ["%Y-%m-%d"]) if isinstance(d, str) and \
            re.fullmatch(r"\d{4}-\d{2}-\d{2}", d) else None
        out.append(dict(voucher_id=r["voucher_id"], word=h.get("Word"),
                        number=None if h.get("Number") is None else int(h["Number"]),
                        voucher_date=vd, date_text=d, entries=o.get("Entries") or [],
                        received_at=r["received_at"]))
    return out


def voucher_number_gaps(base):
    g = defaultdict(lambda: [Counter(), 0])
    for h in voucher_heads(base):
        if h["voucher_date"] is None:
            continue
        x = g[(h["word"], h["voucher_date"].replace(day=1))]
        if h["number"] is not None and h["number"] > 0:
            x[0][h["number"]] += 1
        elif h["number"] == 0:
            x[1] += 1
    out = []
    for (w, m), (c, zero) in g.items():
        if not c:
            continue
        mx = max(c)
        out.append(dict(word=w, month=m, max_number=mx, used=len(c), missing=mx - len(c),
                        repeated=sum(1 for n in c.values() if n >= 2), unassigned=zero))
    return out


def unknown_account_entries(base):
    chart = defaultdict(list)
    for a in table(base, "accounts"):
        chart[a["number"]].append(a)
    out = []
    for l in journal(base):
        rows = chart.get(l["acct_number"])
        p = "unknown" if not rows else ("disabled" if any(a["disabled"] for a in rows) else (
            "not_detail" if any(not a["is_detail"] for a in rows) else None))
        if p:
            out.append(dict(voucher_id=l["voucher_id"], entry_no=l["entry_no"],
                            acct_number=l["acct_number"], problem=p))
    return out


def receivable_by_items(base):
    g = defaultdict(lambda: [0, Decimal(0), Decimal(0), None])
    for l in journal(base):
        a = l["acct_number"]
        if a is None or not (a == "1122" or a.startswith("1122.")):
            continue
        x = g[(l["items"], l["currency"])]
        x[0] += 1
        x[1] += l["debit"] or 0
        x[2] += l["credit"] or 0
        if l["voucher_date"] is not None and (x[3] is None or l["voucher_date"] > x[3]):
            x[3] = l["voucher_date"]
    return [dict(items=k[0], currency=k[1], lines=x[0], debit=x[1], credit=x[2],
                 outstanding=x[1] - x[2], last_date=x[3]) for k, x in g.items()]


def vat_rate_check(base):
    g = defaultdict(lambda: [None, None])
    for l in journal(base):
        j = {"6001": 0, "2221.01.02": 1}.get(l["acct_number"])
        if j is None:
            continue
        x = g[l["voucher_id"]]
        cd = None if l["debit"] is None or l["credit"] is None else l["credit"] - l["debit"]
        x[j] = cd if x[j] is None else (x[j] if cd is None else x[j] + cd)
        x[j] = x[j] if x[j] is not None else None
    out = []
    present = defaultdict(set)
    for l in journal(base):
        if l["acct_number"] in ("6001", "2221.01.02"):
            present[l["voucher_id"]].add(l["acct_number"])
    for v, (rev, vat) in g.items():
        if len(present[v]) < 2:
            continue
        exp = None if rev is None else he(rev * Decimal("0.17"), Q2)
        out.append(dict(voucher_id=v, revenue=rev, vat=vat, expected=exp,
                        difference=None if vat is None or exp is None else vat - exp,
                        ok=None if vat is None or exp is None else vat == exp))
    return out


def duplicate_voucher_content(base):
    g = defaultdict(list)
    for h in voucher_heads(base):
        key = (h["word"], h["date_text"], tuple(
            (e.get("AcctNumber"), e.get("Debit"), e.get("Credit"), e.get("Currency"), e.get("Items"))
            for e in h["entries"]))
        g[key].append(h["voucher_id"])
    return [dict(first_voucher_id=min(v), copies=len(v)) for v in g.values() if len(v) >= 2]


def account_tree_totals(base):
    node = {}
    for a in sorted(table(base, "accounts"), key=lambda a: a["acct_id"]):
        node.setdefault(a["number"], a["parent_number"])
    def chain(n):
        out = [n]
        p = node[n]
        while p is not None and p in node and p not in out:
            out.append(p)
            p = node[p]
        return out
    g = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for l in journal(base):
        if l["acct_number"] not in node:
            continue
        for a in chain(l["acct_number"]):
            x = g[(a, l["currency"])]
            x[0] += 1
            x[1] += l["debit"] or 0
            x[2] += l["credit"] or 0
    return [dict(number=k[0], currency=k[1], lines=x[0], debit=x[1], credit=x[2], net=x[1] - x[2])
            for k, x in g.items()]


def sales_vs_ledger_daily(base):
    orders = {o["order_id"]: o for o in table(base, "delivery_orders")}
    rev = defaultdict(Decimal)
    seen = set()
    for l in table(base, "delivery_lines"):
        if l["order_id"] in orders and l["qty"] is not None and l["price"] is not None:
            rev[l["order_id"]] += he(l["qty"] * l["price"], Q2)
            seen.add(l["order_id"])
    delivered = defaultdict(Decimal)
    for o in seen:
        delivered[orders[o]["bill_date"].date()] += rev[o]
    booked = defaultdict(Decimal)
    for l in journal(base):
        if l["acct_number"] == "6001" and l["voucher_date"] is not None:
            booked[l["voucher_date"]] += (l["credit"] or 0) - (l["debit"] or 0)
    days = set(delivered) | set(booked)
    return [dict(day=d, delivered=delivered.get(d, Decimal(0)), booked=booked.get(d, Decimal(0)),
                 difference=delivered.get(d, Decimal(0)) - booked.get(d, Decimal(0))) for d in days]


def response_notices(base):
    out = []
    for r, i, o in documents(base):
        if o is None:
            continue
        for field, name in (("Message", "message"), ("Error", "error")):
            for k, n in enumerate(o.get(field) or [], start=1):
                out.append(dict(origin="response", source_key=f"{r['file_id']}:{i}", list=name,
                                position=k, notice_id=None if n.get("ID") is None else int(n["ID"]),
                                text=n.get("Description")))
    return out


def receipt_notices(base):
    summary, rows = import_stock_in(base)
    out = []
    for s in summary:
        if s["status"] in ("no_token", "bad_token", "malformed"):
            out.append(dict(origin="receipt", source_key=str(s["request_id"]), list="error",
                            position=1, notice_id=-1 if s["status"] == "malformed" else 1))
    pos = Counter()
    for r in sorted(rows, key=lambda r: (r["request_id"], r["row_no"])):
        lst = "message" if r["code"] is None else "error"
        pos[(r["request_id"], lst)] += 1
        out.append(dict(origin="receipt", source_key=str(r["request_id"]), list=lst,
                        position=pos[(r["request_id"], lst)], notice_id=1 if lst == "message" else -1))
    return out


def inventory_position(base):
    _, rows = import_stock_in(base)
    moves = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in rows:
        if r["code"] is None:
            e = r["element"]
            moves[(e["GoodNumber"], month(r["received_at"]))][0] += Decimal(e["Qty"].strip())
    orders = table(base, "delivery_orders")
    cur = {}
    for o in orders:
        k = o["bill_no"]
        if k not in cur or (o["modified_at"], o["order_id"]) > (cur[k]["modified_at"], cur[k]["order_id"]):
            cur[k] = o
    by_id = {o["order_id"]: o for o in cur.values()}
    goods = current_goods(base)
    for l in table(base, "delivery_lines"):
        o = by_id.get(l["order_id"])
        if o is None or l["qty"] is None:
            continue
        g = goods.get((l["cust_number"], l["good_number"]))
        if g is None or g["coef"] is None or g["coef"] == 0:
            continue
        if l["unit"] is not None and l["unit"] == g["min_unit"]:
            p = l["qty"]
        elif l["unit"] is not None and l["unit"] == g["main_unit"]:
            p = l["qty"] * g["coef"]
        else:
            continue
        moves[(l["good_number"], month(o["bill_date"]))][1] += p
    out = []
    by_good = defaultdict(list)
    for (gn, m), x in moves.items():
        by_good[gn].append((m, x))
    for gn, v in by_good.items():
        pos = Decimal(0)
        for m, (i, o) in sorted(v, key=lambda t: t[0]):
            pos += i - o
            out.append(dict(good_number=gn, month=m, in_qty=i.quantize(Q4), out_qty=o.quantize(Q4),
                            position=pos.quantize(Q4)))
    return out
