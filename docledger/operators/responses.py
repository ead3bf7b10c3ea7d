"""Order response files: split into documents, parse envelopes, flatten.

A response file holds one or more JSON envelopes ``{Result, Message[],
Error[], Count, Orders[]}`` separated by a line containing only ``//``.
Files are split with a regular expression inside Spark, each document is
parsed with the declared wire schema, and unreadable documents are kept
apart rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.functions.dates import parse_order_date
from docledger.functions.text import empty_to_null, is_blank, strip_bom, trim_ws
from docledger.operators.sizing import fenced, spread

DEC = "decimal(28,10)"
REF = "struct<Number: string, Name: string>"
NOTICE = "struct<ID: int, Description: string>"
GOOD = (
    "struct<Number: string, Name: string, Model: string, BarCode: string, CustCode: string, "
    f"VCode: string, MainUnit: string, MinUnit: string, Coef: {DEC}, MainUnitWeight: {DEC}, "
    f"MainUnitV: {DEC}, CustNumber: string, CustName: string, MinPrice: {DEC}, "
    "StockType: string, FreeItem1: string, FreeItem2: string, FreeItem3: string, "
    "FreeItem4: string>")
LINE = (
    f"struct<Good: {GOOD}, SupermarketGood: struct<Number: string, Name: string, Model: string>, "
    f"GoodProperty: string, Unit: string, Qty: {DEC}, Price: {DEC}, Amount: {DEC}, "
    f"Note: string, V: {DEC}, W: {DEC}, MainUnitQty: {DEC}, MinUnitQty: {DEC}>")
ORDER = (
    "struct<Customer: struct<Address: string, Number: string, Name: string>, "
    f"Stock: {REF}, Date: string, BillNo: string, Branch: {REF}, Supermarket: {REF}, "
    "ReceiveAddress: struct<Address: string, Receiver: string, Contact: string, Saler: string, "
    "SalerTel: string, Number: string, Name: string>, Promotioner: string, "
    "PromotionerTel: string, AgreedDeliveryDate: string, IsUrgent: boolean, "
    f"UrgentRate: {DEC}, TransportationCostType: {REF}, DeliveryArea: {REF}, "
    f"DeliveryType: {REF}, SupermarketOrderNo: string, SupplyOrderNo: string, "
    f"Explanation: string, Count: int, Entries: array<{LINE}>, Stocker: string, "
    "Keeper: string, Biller: string>")
# Declared envelope schema of one response document.
ENVELOPE = (f"Result: int, Message: array<{NOTICE}>, Error: array<{NOTICE}>, Count: int, "
            f"Orders: array<{ORDER}>")

# A separator is a line (lines end at LF) holding only "//" once white space,
# CR included, is trimmed.
SEPARATOR = r"(?Umd)^[\s&&[^\n]]*//[\s&&[^\n]]*$"

OK, NOT_FOUND, FAILED, UNREADABLE = "ok", "not_found", "failed", "unreadable"


def split_documents(files: DataFrame) -> DataFrame:
    """One row per non-blank document: file columns (minus content), doc_no, doc.

    doc_no numbers the documents from 1 in file order after blank ones are
    dropped. A file received twice appears twice, once per copy.
    """
    parts = F.filter(F.split(strip_bom(F.col("content")), SEPARATOR), lambda d: ~is_blank(d))
    keep = [c for c in files.columns if c != "content"]
    return spread(files, "content").select(*keep, F.posexplode(parts).alias("_pos", "doc")) \
        .withColumn("doc_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def normalize_blanks(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the wire's unset text ``""`` into null in the given (default: all) string columns."""
    names = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in names else F.col(c)
                       for c in df.columns])


# Parser options: standard JSON only (no single-quoted strings), keep what
# cannot be read in a corrupt-record field instead of failing the job.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def sole_object(text: Column, fields: str) -> Column:
    """The ``fields`` of a text that is exactly one JSON object, else null.

    The parser stops at the end of the first value, so it would accept text
    that follows an object. The text is therefore parsed as the first of two
    list elements, the second being a mark that states the text's length:
    trailing content, a second document, a truncation or single quotes all
    keep the mark from its place.
    """
    size = F.length(text)
    marked = F.concat(F.lit("["), text, F.lit(',{"_end":'), size.cast("string"), F.lit("}]"))
    items = F.from_json(marked, f"array<struct<{fields}, _end: int>>", JSON_OPTIONS)
    # The list is held in an array so that the lambdas can name it twice but parse it once.
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))["_end"] == size))
    return F.get(F.transform(whole, lambda x: F.get(x, F.lit(0))), F.lit(0))


def parse_envelopes(docs: DataFrame) -> DataFrame:
    """Add ``readable`` and the parsed ``env`` struct (null when unreadable)."""
    return docs.withColumn("env", fenced(sole_object(trim_ws(F.col("doc")), ENVELOPE))) \
        .withColumn("readable", F.col("env").isNotNull())


def classify(env: Column) -> Column:
    """failed (Result not 1 or null), not_found (no orders) or ok; ignores Count."""
    orders = F.coalesce(F.size(env["Orders"]), F.lit(-1))
    return F.when(~F.coalesce(env["Result"] == 1, F.lit(False)), F.lit(FAILED)) \
        .when(orders <= 0, F.lit(NOT_FOUND)).otherwise(F.lit(OK))


def entry_count(env: Column) -> Column:
    """Number of entries over all orders of an envelope."""
    sizes = F.transform(F.coalesce(env["Orders"], F.array()),
                        lambda o: F.coalesce(F.size(o["Entries"]), F.lit(0)))
    return F.aggregate(sizes, F.lit(0), lambda acc, x: acc + F.greatest(x, F.lit(0)))


def document_summary(parsed: DataFrame) -> DataFrame:
    """Per document: readable, status, count, orders and entries."""
    env = F.col("env")
    r = F.col("readable")
    n_orders = F.greatest(F.coalesce(F.size(env["Orders"]), F.lit(0)), F.lit(0))
    return parsed.select(
        "file_id", "doc_no", "readable",
        F.when(r, classify(env)).otherwise(F.lit(UNREADABLE)).alias("status"),
        F.when(r, env["Count"]).alias("count"),
        F.when(r, n_orders).cast("int").alias("orders"),
        F.when(r, entry_count(env)).cast("int").alias("entries"),
        *[c for c in parsed.columns if c in ("received_at",)])


def flatten_orders(parsed: DataFrame) -> DataFrame:
    """One row per order of readable documents, order_no from 1 (``o`` struct)."""
    return parsed.where("readable").select(
        "file_id", "doc_no", *[c for c in parsed.columns if c in ("received_at",)],
        F.posexplode(F.col("env.Orders")).alias("_pos", "o")) \
        .withColumn("order_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def order_headers(orders: DataFrame) -> DataFrame:
    """Flat header table: parties, delivery address and contacts, typed dates, staff.

    Text is kept as written, but unset text (``""``) is null. ``bad_dates``
    counts dates that are set but can't be read.
    """
    o = F.col("o")

    def text(field: Column, name: str) -> Column:
        return empty_to_null(field).alias(name)

    def ref(name: str, prefix: str) -> list[Column]:
        return [text(o[name]["Number"], f"{prefix}_number"), text(o[name]["Name"], f"{prefix}_name")]

    def bad(date: Column) -> Column:
        return F.when((date != "") & parse_order_date(date).isNull(), 1).otherwise(0)

    store = o["ReceiveAddress"]
    return orders.select(
        "file_id", "doc_no", "order_no", text(o["BillNo"], "bill_no"),
        parse_order_date(o["Date"]).alias("order_date"),
        parse_order_date(o["AgreedDeliveryDate"]).alias("agreed_delivery_date"),
        (bad(o["Date"]) + bad(o["AgreedDeliveryDate"])).alias("bad_dates"),
        *ref("Customer", "customer"), text(o["Customer"]["Address"], "customer_address"),
        *ref("Stock", "stock"), *ref("Branch", "branch"), *ref("Supermarket", "supermarket"),
        *ref("ReceiveAddress", "store"), text(store["Address"], "store_address"),
        *ref("TransportationCostType", "freight_type"), *ref("DeliveryArea", "area"),
        *ref("DeliveryType", "delivery_type"),
        text(store["Receiver"], "receiver"), text(store["Contact"], "contact"),
        text(store["Saler"], "saler"), text(store["SalerTel"], "saler_tel"),
        text(o["Promotioner"], "promotioner"), text(o["PromotionerTel"], "promotioner_tel"),
        o["IsUrgent"].alias("is_urgent"), o["UrgentRate"].alias("urgent_rate"),
        text(o["SupermarketOrderNo"], "supermarket_order_no"),
        text(o["SupplyOrderNo"], "supply_order_no"), text(o["Explanation"], "explanation"),
        o["Count"].alias("count"), text(o["Stocker"], "stocker"), text(o["Keeper"], "keeper"),
        text(o["Biller"], "biller"))


# Column name -> field of an entry's embedded product.
GOOD_COLUMNS = {
    "good_number": "Number", "good_name": "Name", "good_model": "Model", "good_bar_code": "BarCode",
    "good_cust_code": "CustCode", "good_v_code": "VCode", "good_main_unit": "MainUnit",
    "good_min_unit": "MinUnit", "good_coef": "Coef", "good_main_unit_weight": "MainUnitWeight",
    "good_main_unit_v": "MainUnitV", "good_cust_number": "CustNumber", "good_cust_name": "CustName",
    "good_min_price": "MinPrice", "good_stock_type": "StockType", "good_free_item1": "FreeItem1",
    "good_free_item2": "FreeItem2", "good_free_item3": "FreeItem3", "good_free_item4": "FreeItem4",
}


def order_lines(orders: DataFrame) -> DataFrame:
    """Flat line table: one row per entry, with all its fields and those of its product.

    Numbers are the stated ones. Unset text (``""``) is null.
    """
    lines = orders.select("file_id", "doc_no", "order_no", F.col("o.BillNo").alias("bill_no"),
                          F.posexplode(F.col("o.Entries")).alias("_pos", "e"))
    e = F.col("e")
    retail = e["SupermarketGood"]
    return normalize_blanks(lines.select(
        "file_id", "doc_no", "order_no", (F.col("_pos") + 1).cast("int").alias("entry_no"), "bill_no",
        *[e["Good"][field].alias(name) for name, field in GOOD_COLUMNS.items()],
        retail["Number"].alias("supermarket_good_number"), retail["Name"].alias("supermarket_good_name"),
        retail["Model"].alias("supermarket_good_model"), e["GoodProperty"].alias("good_property"),
        e["Unit"].alias("unit"), e["Qty"].alias("qty"), e["Price"].alias("price"),
        e["Amount"].alias("amount"), e["Note"].alias("note"), e["V"].alias("v"), e["W"].alias("w"),
        e["MainUnitQty"].alias("main_unit_qty"), e["MinUnitQty"].alias("min_unit_qty")))


def good_copies(parsed: DataFrame) -> DataFrame:
    """Every embedded product copy (``g`` struct) of readable documents."""
    orders = flatten_orders(parsed)
    return orders.select("file_id", "doc_no", "order_no",
                         F.posexplode(F.col("o.Entries")).alias("_pos", "e")) \
        .select("file_id", "doc_no", "order_no", (F.col("_pos") + 1).alias("entry_no"),
                F.col("e.Good").alias("g")) \
        .where(F.col("g").isNotNull())
