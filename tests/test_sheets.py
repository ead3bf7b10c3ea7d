"""Stock-in sheets exported as CSV. The sheets in these tests are made up."""

import csv
import json
import tempfile

from docledger.plans import intake
from docledger.sources.sheets import DETAIL_COLUMNS, sheet_rows
from docledger.sources.tables import read_table


def rows_of(spark, *contents):
    df = spark.createDataFrame(list(enumerate(contents)), "i int, content string")
    return [(r.readable, r.rows and [tuple(x) for x in r.rows]) for r in sheet_rows(df).orderBy("i").collect()]


def test_cells_and_columns(spark):
    assert rows_of(
        spark,
        'Note,BillNo ,Qty\r\n1,"x, ""y""\nz",3\r\n\r\n,,\nq',  # quotes, a line break, blank and short rows
        "﻿Qty,BillNo,Qty\n1,2,3\n",                        # the first of equal names counts
        '"BillNo",Amount\n"", 5 \n',                            # spaces stay
    ) == [(True, [('x, "y"\nz', None, "3", None), (None,) * 4, (None,) * 4]),
          (True, [("2", None, "1", None)]), (True, [(None, None, None, " 5 ")])]


def test_sheets_without_rows_and_unreadable_sheets(spark):
    assert rows_of(spark, "", None, "BillNo\n", 'BillNo\n"open', 'BillNo\na\n"open,\n1,2\n') == \
        [(True, []), (True, []), (True, []), (False, None), (False, None)]


def test_rows_equal_those_of_a_plain_csv_reader(spark, sf001):
    for sheet in sheet_rows(read_table(spark, sf001, "sheet_exports")).where("readable").collect():
        text = sheet.content.removeprefix("﻿").replace("\r\n", "\n")
        records = [r for r in csv.reader(text.splitlines(True)) if r] or [[]]
        names = [n.strip() for n in records[0]]
        at = [names.index(c) if c in names else None for c in DETAIL_COLUMNS]
        want = [tuple((r[i] or None) if i is not None and i < len(r) else None for i in at) for r in records[1:]]
        assert [tuple(v and v.replace("\r\n", "\n") for v in r) for r in sheet.rows] == want


def test_import_writes_every_row_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="sheets-")
    intake.write_sheet_import(spark, sf001, out)
    receipts = intake.write_sheet_import(spark, sf001, out)  # a rerun replaces the outputs
    rows = intake.import_sheet_exports(spark, sf001)
    assert spark.read.parquet(f"{out}/staged").count() == rows.where("code is null").count() > 0
    assert spark.read.parquet(f"{out}/rejected").count() == rows.where("code is not null").count() > 0
    unreadable = spark.read.parquet(f"{out}/unreadable")
    assert unreadable.count() > 0 and receipts.join(unreadable, "request_id").count() == 0
    assert receipts.count() + unreadable.count() == read_table(spark, sf001, "sheet_exports").count()


def test_batches_hold_the_rows_in_sheet_order(spark, sf001):
    batch = intake.sheet_batches(spark, sf001).where("body like '%BillNo%'").orderBy("request_id").first()
    rows = intake.import_sheet_exports(spark, sf001).where(f"sheet_id = {batch.request_id}").orderBy("row_no")
    assert [d["BillNo"] for d in json.loads(batch.body)["Detail"]] == [r.bill_no for r in rows.collect()]
