"""Stock-in spreadsheets exported as CSV, one sheet per row of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.functions.text import empty_to_null, strip_bom, trim_ws

DETAIL_COLUMNS = ["BillNo", "GoodNumber", "Qty", "Amount"]

# A cell is quoted, plain or empty. Only quoted ones hold commas, line breaks
# and doubled quotes. Records end at LF, CRLF or the end of the sheet.
CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^",\n][^,\n]*+|)'
RECORD = rf"{CELL}(?:,{CELL})*+(?:\n|\z)"


def cells(record: Column) -> Column:
    """The cells of one record, without their quotes."""
    line = F.regexp_replace(record, r"\r?\n\z", "")
    # A comma before the record gives each cell, empty ones included, a character to start with.
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf"(?:,({CELL}))"), 1)
    quoted = r'(?s)\A"(.*)"[^"]*\z'
    return F.transform(found, lambda c: F.when(
        c.startswith('"'), F.replace(F.regexp_extract(c, quoted, 1), F.lit('""'), F.lit('"'))).otherwise(c))


def sheet_rows(sheets: DataFrame) -> DataFrame:
    """Add ``readable`` and ``rows``, the sheet's rows as import details in sheet order.

    ``sheets`` has a text column ``content``. Its first record names the columns,
    in any order; the first of equal names counts. Absent columns, absent cells
    and empty cells are null. Empty lines are no records. A sheet that ends
    inside a quoted cell is unreadable and has no rows.
    """
    content = F.coalesce(strip_bom(F.col("content")), F.lit(""))
    found = F.regexp_extract_all(content, F.lit(RECORD), 0)
    # Where a quoted cell has no end, no record matches and text is left over.
    taken = F.aggregate("_found", F.lit(0), lambda total, r: total + F.length(r))
    records = F.transform(F.filter("_found", lambda r: ~r.rlike(r"\A\r?\n?\z")), cells)
    names = F.transform(F.get("_records", F.lit(0)), trim_ws)

    def row(record: Column) -> Column:
        # A position of 0 (no such column) is turned into -1, where get() finds nothing.
        return F.struct(*[empty_to_null(F.get(record, F.array_position("_names", F.lit(c)).cast("int") - 1)).alias(c)
                          for c in DETAIL_COLUMNS])

    return (sheets.withColumn("_found", found)
            .withColumn("readable", taken == F.length(content))
            .withColumn("_records", F.when(F.col("readable"), records))
            .withColumn("_names", names)
            .withColumn("rows", F.transform(F.slice("_records", 2, F.greatest(F.size("_records"), F.lit(1))), row))
            .drop("_found", "_records", "_names"))


def read_sheet_exports(sheets: DataFrame, token: str | None = None) -> DataFrame:
    """Turn exported sheets into import requests, one batch per readable sheet.

    The result has the columns of the import request table, so the import jobs
    run on it unchanged. The task id is the file name without its extension.
    """
    body = F.to_json(F.struct(F.regexp_replace("file_name", r"\.[^.]*$", "").alias("ID"),
                              F.col("rows").alias("Detail")), {"ignoreNullFields": "false"})
    return sheet_rows(sheets).where("readable").select(
        F.col("sheet_id").alias("request_id"), F.col("exported_at").alias("sent_at"),
        F.col("exported_at").alias("received_at"), F.lit(token).cast("string").alias("usr_token"),
        F.lit(None).cast("string").alias("erp_user"), body.alias("body"))
