"""Stock-in import: token gate, batch parsing, row routing and receipts.

A client POSTs ``{"ID": task id, "Detail": [{"BillNo", "GoodNumber", "Qty",
"Amount"}, ...]}`` with its API token in a header. The endpoint refuses a
missing or invalid token, numbers the detail rows from 1, stages every row
that passes the rules, and answers with one receipt per request listing the
staged rows as messages and the rejected rows as errors, in row order.

Here a whole table of requests is processed at once. The token check is a
join against the enabled users' tokens, the rows are exploded with their
positions, routed by ordered rules, and regrouped per request only as small
counts and receipt items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.functions.decimals import WIDE
from docledger.functions.text import is_ascii_decimal, is_blank, strip_bom, trim_ws
from docledger.operators.responses import sole_object
from docledger.operators.sizing import fenced, spread

DETAIL_TYPE = "struct<BillNo: string, GoodNumber: string, Qty: string, Amount: string>"
# Declared body schema. Variants keep apart what clients send as text, number or
# object. Every detail field is then read as text and typed later, so that one
# bad value rejects one row instead of failing the job.
BATCH_FIELDS = "ID: variant, Detail: variant"

# Request status, its receipt Result code, and whether rows are processed.
NO_TOKEN, BAD_TOKEN, MALFORMED, OK, ROWS_FAILED = (
    "no_token", "bad_token", "malformed", "ok", "rows_failed")
RESULT_CODES = {NO_TOKEN: -1, BAD_TOKEN: 0, MALFORMED: -1, OK: 1, ROWS_FAILED: -1}

# Row rules in the order they are checked; the first failure names the row.
# Each rule is (code, reason, violated) where violated(element, known_good)
# returns a boolean Column; a rule that evaluates to null counts as violated.


def _qty_ok(el: Column) -> Column:
    qty = trim_ws(el["Qty"])
    return is_ascii_decimal(qty) & ~qty.startswith("-") & qty.rlike("[1-9]")


def _amount_ok(el: Column) -> Column:
    amount = trim_ws(el["Amount"])
    return el["Amount"].isNull() | (is_ascii_decimal(amount) & ~(amount.startswith("-") & amount.rlike("[1-9]")))


RULES = [
    ("NULL_ROW", "row is empty", lambda el, known: el.isNull()),
    ("NO_BILLNO", "bill number is missing",
     lambda el, known: el["BillNo"].isNull() | is_blank(el["BillNo"])),
    ("BAD_QTY", "quantity is not a positive decimal", lambda el, known: ~_qty_ok(el)),
    ("BAD_AMOUNT", "amount is not a non-negative decimal", lambda el, known: ~_amount_ok(el)),
    ("UNKNOWN_GOOD", "product number is not in the product master", lambda el, known: ~known),
]
RULE_REASONS = {code: reason for code, reason, _ in RULES}


def valid_tokens(users: DataFrame) -> DataFrame:
    """Tokens of enabled users (forbidden 0), one row each."""
    return users.where((F.col("forbidden") == 0) & F.col("token").isNotNull()) \
        .select(F.col("token").alias("_valid_token")).distinct()


def generated_task_id(request_id: Column) -> Column:
    """GUID-shaped id derived from the request id: unique and stable on rerun."""
    h = F.sha2(F.concat(F.lit("stock-in:"), request_id.cast("string")), 256)
    return F.upper(F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                               F.substring(h, 13, 4), F.substring(h, 17, 4),
                               F.substring(h, 21, 12)))


def parse_batches(requests: DataFrame) -> DataFrame:
    """Parse each body with the declared schema and flag unreadable ones.

    A body is readable when, after dropping a leading byte-order mark and
    outer white space, it is exactly one JSON object whose ``Detail`` is a
    list. The text is parsed once. An element that is no object has none of
    the fields, which rejects that row and not its batch.
    Adds ``body_ok`` (bool), ``task_ref`` (the client's ID if it is a text) and ``details``.
    """
    out = spread(requests, "body").withColumn("_batch", fenced(sole_object(
        trim_ws(strip_bom(F.col("body"))), BATCH_FIELDS)))
    no_fields = F.from_json(F.lit("{}"), DETAIL_TYPE)
    items = F.transform(
        F.try_variant_get("_batch.Detail", "$", "array<variant>"),
        lambda v: F.when(~F.is_variant_null(v), F.coalesce(F.try_variant_get(v, "$", DETAIL_TYPE), no_fields)))
    return out.withColumn("details", fenced(items)) \
        .withColumn("body_ok", F.col("details").isNotNull()) \
        .withColumn("task_ref", text_only(F.col("_batch.ID"))) \
        .drop("_batch")


def text_only(value: Column) -> Column:
    """The text of a variant that holds a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def gate_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Classify each request before row work: no_token, bad_token, malformed or admitted.

    The token comparison is exact (case and spaces included). Returns the
    request columns plus ``pre_status`` (null when admitted) and ``task_id``
    (client ID if a non-empty string, else a generated one; null when the
    request is refused or malformed).
    """
    tokens = valid_tokens(users)
    gated = parse_batches(requests).join(
        tokens, F.col("usr_token") == F.col("_valid_token"), "left")
    token = F.col("usr_token")
    pre = (F.when(token.isNull() | (token == ""), F.lit(NO_TOKEN))
           .when(F.col("_valid_token").isNull(), F.lit(BAD_TOKEN))
           .when(~F.col("body_ok"), F.lit(MALFORMED)))
    task = F.when(pre.isNull(), F.when(F.col("task_ref").isNotNull() & (F.col("task_ref") != ""),
                                       F.col("task_ref"))
                  .otherwise(generated_task_id(F.col("request_id"))))
    return gated.withColumn("pre_status", pre).withColumn("task_id", task).drop("_valid_token")


def rule_code(el: Column, known_good: Column, rules=RULES) -> Column:
    """First failing rule of one detail element, null when it passes."""
    out = None
    for code, _, violated in rules:
        cond = F.coalesce(violated(el, known_good), F.lit(True))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def route_rows(gated: DataFrame, goods: DataFrame, rules=RULES) -> DataFrame:
    """One row per detail element of admitted requests, numbered from 1, plus
    one placeholder row (``row_no`` null) per refused, malformed or empty request;
    a malformed request's placeholder carries its body for quarantine.

    Keeping every request in the same pass lets the receipt summary be one
    regroup of this table, so request bodies are parsed once. Columns:
    request_id, task_id, received_at, pre_status, row_no, BillNo, GoodNumber,
    qty_text and amount_text (as sent), qty and amount (decimals, null when
    unparseable), code and reason (null when staged or for placeholders).
    """
    details = F.when(F.col("pre_status").isNull(), F.col("details"))
    rows = gated.select("request_id", "task_id", "received_at", "pre_status",
                        F.when(F.col("pre_status") == MALFORMED, F.col("body"))
                        .alias("unreadable_body"),
                        F.posexplode_outer(details).alias("_pos", "_el"))
    numbers = goods.select(F.col("number").alias("_good_number")).distinct() \
        .withColumn("_known", F.lit(True))
    rows = rows.join(numbers, F.col("_el.GoodNumber") == F.col("_good_number"), "left")
    present = F.col("_pos").isNotNull()
    code = F.when(present, rule_code(F.col("_el"), F.coalesce(F.col("_known"), F.lit(False)),
                                     rules))
    reason = F.element_at(F.create_map(*[x for c, r, _ in rules for x in (F.lit(c), F.lit(r))]),
                          code)
    return rows.select(
        "request_id", "task_id", "received_at", "pre_status", "unreadable_body",
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        F.col("_el.BillNo").alias("BillNo"), F.col("_el.GoodNumber").alias("GoodNumber"),
        F.col("_el.Qty").alias("qty_text"), F.col("_el.Amount").alias("amount_text"),
        trim_ws(F.col("_el.Qty")).try_cast(WIDE).alias("qty"),
        trim_ws(F.col("_el.Amount")).try_cast(WIDE).alias("amount"),
        code.alias("code"), F.when(code.isNotNull(), reason).alias("reason"))


@dataclass
class IntakeRun:
    """Lazy outputs of one import run."""

    requests: DataFrame   # one row per request with pre_status and task_id
    routed: DataFrame     # detail rows plus one placeholder per request without rows

    @property
    def rows(self) -> DataFrame:
        """One row per detail element of admitted requests."""
        return self.routed.where(F.col("row_no").isNotNull()) \
            .drop("pre_status", "unreadable_body")

    @property
    def staged(self) -> DataFrame:
        return self.rows.where(F.col("code").isNull()).drop("code", "reason")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where(F.col("code").isNotNull())

    @property
    def unreadable(self) -> DataFrame:
        """Bodies of token-admitted requests that could not be read (no token kept)."""
        return unreadable_of(self.routed)


def unreadable_of(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("pre_status") == MALFORMED) \
        .select("request_id", "received_at", F.col("unreadable_body").alias("body"))


def run_intake(requests: DataFrame, users: DataFrame, goods: DataFrame,
               rules=RULES) -> IntakeRun:
    """Gate, parse and route a table of import requests with ordered row ``rules``."""
    gated = gate_requests(requests, users)
    return IntakeRun(gated.drop("details"), route_rows(gated, goods, rules))


def receipt_summary(run: IntakeRun, routed: DataFrame | None = None) -> DataFrame:
    """One row per request: status, result, task id and row counts.

    A single regroup of the routed rows (which carry every request); rows of
    one request come from one body and collapse map-side. ``routed`` may be
    a re-read of the written routed table, so counts reflect what was stored.
    """
    routed = run.routed if routed is None else routed
    present = F.col("row_no").isNotNull()
    g = routed.groupBy("request_id").agg(
        F.first("pre_status", ignorenulls=True).alias("pre_status"),
        F.first("task_id", ignorenulls=True).alias("task_id"),
        F.first("received_at", ignorenulls=True).alias("received_at"),
        F.count_if(present).alias("_total"),
        F.count_if(present & F.col("code").isNull()).alias("_staged"),
        F.count_if(F.col("code").isNotNull()).alias("_rejected"))
    status = F.coalesce(F.col("pre_status"),
                        F.when(F.col("_rejected") > 0, F.lit(ROWS_FAILED)).otherwise(F.lit(OK)))
    result = F.element_at(F.create_map(*[x for k, v in RESULT_CODES.items()
                                         for x in (F.lit(k), F.lit(v))]), status)
    return g.select(
        "request_id", status.alias("status"), result.cast("int").alias("result"),
        "task_id", F.col("_total").cast("int").alias("rows_total"),
        F.col("_staged").cast("int").alias("rows_staged"),
        F.col("_rejected").cast("int").alias("rows_rejected"), "received_at")


def row_message(row_no: Column, bill_no: Column, text: Column) -> Column:
    """Log line naming the sheet row and its bill number; null parts print empty."""
    return F.concat(F.lit("Row ["), row_no.cast("string"), F.lit("]["),
                    F.coalesce(bill_no, F.lit("")), F.lit("] "), text)


REFUSAL_TEXT = {
    NO_TOKEN: "client supplied no credentials",
    BAD_TOKEN: "client is not authenticated",
    MALFORMED: "request body is not a readable batch",
}


def receipt_items(rows: DataFrame) -> DataFrame:
    """Per-row receipt items: a message for a staged row, an error otherwise.

    Columns: request_id, list ('message' or 'error'), row_no, ID, Code,
    Message, Value (the row number).
    """
    staged = F.col("code").isNull()
    text = F.when(staged, F.lit("staged.")) \
        .otherwise(F.concat(F.lit("rejected: "), F.col("reason")))
    return rows.select(
        "request_id",
        F.when(staged, F.lit("message")).otherwise(F.lit("error")).alias("list"),
        "row_no",
        F.when(staged, F.lit(1)).otherwise(F.lit(-1)).alias("ID"),
        F.when(staged, F.lit("SUCCESS")).otherwise(F.col("code")).alias("Code"),
        row_message(F.col("row_no"), F.col("BillNo"), text).alias("Message"),
        F.col("row_no").alias("Value"))


def refusal_items(summary: DataFrame) -> DataFrame:
    """The single error item of a refused or malformed request."""
    refused = summary.where(F.col("status").isin(NO_TOKEN, BAD_TOKEN, MALFORMED))
    text = F.element_at(F.create_map(*[x for k, v in REFUSAL_TEXT.items()
                                       for x in (F.lit(k), F.lit(v))]), F.col("status"))
    return refused.select(
        "request_id", F.lit("error").alias("list"), F.lit(1).alias("row_no"),
        F.when(F.col("status") == MALFORMED, F.lit(-1)).otherwise(F.lit(1)).alias("ID"),
        F.upper(F.col("status")).alias("Code"), text.alias("Message"),
        F.lit(None).cast("int").alias("Value"))


NOTICE_TYPE = "struct<ID: int, Code: string, Message: string, Value: int>"


def build_receipts(summary: DataFrame, rows: DataFrame) -> DataFrame:
    """One receipt document per request: Result, Value, Messages, Errors.

    Items are sorted by row number; a receipt is bounded by its own batch,
    which already arrived as one request body.
    """
    items = receipt_items(rows).unionByName(refusal_items(summary))
    item = F.struct(F.col("row_no"), F.col("ID").cast("int").alias("ID"), "Code", "Message",
                    F.col("Value").cast("int").alias("Value"))
    lists = items.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("list") == "message", item))).alias("_m"),
        F.array_sort(F.collect_list(F.when(F.col("list") == "error", item))).alias("_e"))
    strip = lambda c: F.transform(F.coalesce(F.col(c), F.array()),
                                  lambda x: F.struct(x["ID"].alias("ID"), x["Code"].alias("Code"),
                                                     x["Message"].alias("Message"),
                                                     x["Value"].alias("Value")))
    empty = F.array().cast(f"array<{NOTICE_TYPE}>")
    return summary.join(lists, "request_id", "left").select(
        "request_id",
        F.col("result").alias("Result"),
        F.coalesce(F.col("task_id"), F.lit("")).alias("Value"),
        F.coalesce(strip("_m"), empty).alias("Messages"),
        F.coalesce(strip("_e"), empty).alias("Errors"))
