"""Delivery orders: current lines, order totals, enrichment and document assembly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.functions.decimals import MEASURE, MONEY
from docledger.functions.text import null_to_empty
from docledger.operators.measures import attach_goods, measure_lines
from docledger.operators.versions import current_base_items, current_goods, current_orders

# Header code column -> base_items class that resolves it, and the wire name.
HEADER_REFERENCES = [
    ("customer_number", "customer", "Customer"),
    ("stock_number", "stock", "Stock"),
    ("branch_number", "branch", "Branch"),
    ("supermarket_number", "supermarket", "Supermarket"),
    ("store_number", "store", "ReceiveAddress"),
    ("freight_type_number", "freight_type", "TransportationCostType"),
    ("area_number", "area", "DeliveryArea"),
    ("delivery_type_number", "delivery_type", "DeliveryType"),
]


def lines_of_orders(orders: DataFrame, lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """Lines whose order_id is in ``orders``, with the requested header columns.

    Orphan lines drop out. The join key order_id is unique on the order
    side, so there is no key skew; both sides shuffle on it once.
    """
    return lines.join(orders.select("order_id", *order_cols), "order_id")


def current_order_lines(orders: DataFrame, lines: DataFrame, order_cols: list[str]) -> DataFrame:
    return lines_of_orders(current_orders(orders), lines, order_cols)


def measured_lines(lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Lines with amount, cases, weight_t, volume_m3 and flagged (current goods)."""
    return measure_lines(attach_goods(lines, current_goods(goods)))


def order_totals(measured: DataFrame) -> DataFrame:
    """Per order_id: line_count, amount, cases, weight_t, volume_m3, flagged_lines.

    Sums run over per-line rounded values where they exist (null when none).
    Lines of one order collapse map-side before the shuffle.
    """
    return measured.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum("cases").cast(MEASURE).alias("cases"),
        F.sum("weight_t").cast(MEASURE).alias("weight_t"),
        F.sum("volume_m3").cast(MEASURE).alias("volume_m3"),
        F.count_if(F.col("flagged")).cast("int").alias("flagged_lines"))


def reference_struct(number: Column, name: Column, extra: list[tuple[str, Column]] | None = None
                     ) -> Column:
    fields = [null_to_empty(c).alias(n) for n, c in (extra or [])]
    return F.struct(*fields, null_to_empty(number).alias("Number"), null_to_empty(name).alias("Name"))


def enrich_headers(orders: DataFrame, base_items: DataFrame) -> DataFrame:
    """Attach the eight coded references as wire structs {..., Number, Name}.

    Unknown or empty codes give a struct of blanks. Spark broadcasts the
    coded references as long as they are small.
    """
    items = current_base_items(base_items).select(
        "item_class", "number", "name", "address", "receiver", "contact", "saler", "saler_tel")
    out = orders
    for col, cls, wire in HEADER_REFERENCES:
        ref = items.where(F.col("item_class") == cls).select(
            F.col("number").alias(f"_{wire}_no"), F.col("name").alias(f"_{wire}_name"),
            F.col("address").alias(f"_{wire}_addr"), F.col("receiver").alias(f"_{wire}_rcv"),
            F.col("contact").alias(f"_{wire}_contact"), F.col("saler").alias(f"_{wire}_saler"),
            F.col("saler_tel").alias(f"_{wire}_tel"))
        out = out.join(ref, F.col(col) == F.col(f"_{wire}_no"), "left")
        known = F.col(f"_{wire}_no").isNotNull()
        name = F.when(known, F.col(f"_{wire}_name"))
        number = F.when(known, F.col(col))
        if wire == "Customer":
            s = reference_struct(number, name, [("Address", F.when(known, F.col(f"_{wire}_addr")))])
        elif wire == "ReceiveAddress":
            s = reference_struct(number, name, [
                ("Address", F.when(known, F.col(f"_{wire}_addr"))),
                ("Receiver", F.when(known, F.col(f"_{wire}_rcv"))),
                ("Contact", F.when(known, F.col(f"_{wire}_contact"))),
                ("Saler", F.when(known, F.col(f"_{wire}_saler"))),
                ("SalerTel", F.when(known, F.col(f"_{wire}_tel")))])
        else:
            s = reference_struct(number, name)
        out = out.withColumn(wire, s).drop(*[c for c in out.columns if c.startswith(f"_{wire}_")])
    return out


def wire_date(col: Column) -> Column:
    """Dates on the wire are ``yyyy/M/d``; unset is the empty string."""
    return null_to_empty(F.date_format(col, "yyyy/M/d"))


GOOD_FIELDS = [
    ("Number", "number"), ("Name", "name"), ("Model", "model"), ("BarCode", "bar_code"),
    ("CustCode", "cust_code"), ("VCode", "v_code"), ("MainUnit", "main_unit"),
    ("MinUnit", "min_unit"), ("Coef", "coef"), ("MainUnitWeight", "main_unit_weight"),
    ("MainUnitV", "main_unit_v"), ("CustNumber", "cust_number"), ("CustName", "cust_name"),
    ("MinPrice", "min_price"), ("StockType", "stock_type"), ("FreeItem1", "free_item1"),
    ("FreeItem2", "free_item2"), ("FreeItem3", "free_item3"), ("FreeItem4", "free_item4"),
]
NUMERIC_GOOD_FIELDS = {"coef", "main_unit_weight", "main_unit_v", "min_price"}


def line_documents(lines: DataFrame, goods: DataFrame) -> DataFrame:
    """One wire LINE struct per line (column ``entry``) with order_id, entry_seq, line_id.

    An unknown product is a struct of blanks.
    """
    cols = tuple(c for _, c in GOOD_FIELDS if c not in ("number", "cust_number"))
    measured = measure_lines(attach_goods(lines, current_goods(goods), cols))
    good = F.struct(*[
        (F.col(f"g_{c}") if c in NUMERIC_GOOD_FIELDS else null_to_empty(F.col(f"g_{c}"))).alias(w)
        if c not in ("number", "cust_number") else null_to_empty(
            F.when(F.col("g_known"), F.col("good_number" if c == "number" else "cust_number"))).alias(w)
        for w, c in GOOD_FIELDS])
    kind_min = F.col("unit") == F.col("g_min_unit")
    entry = F.struct(
        good.alias("Good"),
        F.struct(null_to_empty(F.col("supermarket_good_number")).alias("Number"),
                 F.lit("").alias("Name"), F.lit("").alias("Model")).alias("SupermarketGood"),
        null_to_empty(F.col("good_property")).alias("GoodProperty"),
        null_to_empty(F.col("unit")).alias("Unit"),
        F.col("qty").alias("Qty"), F.col("price").alias("Price"),
        F.col("amount").alias("Amount"), null_to_empty(F.col("note")).alias("Note"),
        F.col("volume_m3").alias("V"), F.col("weight_t").alias("W"),
        F.col("cases").alias("MainUnitQty"),
        F.when(F.col("flagged"), F.lit(None))
        .when(kind_min, F.col("qty")).otherwise(F.col("qty") * F.col("g_coef")).alias("MinUnitQty"))
    return measured.select("order_id", "entry_seq", "line_id", "flagged", entry.alias("entry"))


def assemble_orders(headers: DataFrame, entries: DataFrame) -> DataFrame:
    """Nest entries under headers in entry_seq order (ties by line_id).

    Orders without lines keep an empty ``Entries`` list and ``Count`` 0. An
    order's list is bounded by its own lines.
    """
    nested = entries.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("entry_seq", "line_id", "entry"))).alias("_e"))
    out = headers.join(nested, "order_id", "left")
    ent = F.transform(F.coalesce(F.col("_e"), F.array()), lambda x: x["entry"])
    return out.withColumn("Entries", ent).drop("_e")


def order_document(enriched: DataFrame) -> DataFrame:
    """Wire ORDER documents from enriched headers with nested Entries."""
    return enriched.select(
        "order_id",
        F.struct(
            F.col("Customer"), F.col("Stock"), wire_date(F.col("bill_date")).alias("Date"),
            null_to_empty(F.col("bill_no")).alias("BillNo"), F.col("Branch"),
            F.col("Supermarket"), F.col("ReceiveAddress"),
            null_to_empty(F.col("promotioner")).alias("Promotioner"),
            null_to_empty(F.col("promotioner_tel")).alias("PromotionerTel"),
            wire_date(F.col("agreed_delivery_date")).alias("AgreedDeliveryDate"),
            F.col("is_urgent").alias("IsUrgent"),
            F.col("urgent_rate").alias("UrgentRate"), F.col("TransportationCostType"),
            F.col("DeliveryArea"), F.col("DeliveryType"),
            null_to_empty(F.col("supermarket_order_no")).alias("SupermarketOrderNo"),
            null_to_empty(F.col("supply_order_no")).alias("SupplyOrderNo"),
            null_to_empty(F.col("explanation")).alias("Explanation"),
            F.size("Entries").alias("Count"), F.col("Entries"),
            null_to_empty(F.col("stocker")).alias("Stocker"),
            null_to_empty(F.col("keeper")).alias("Keeper"),
            null_to_empty(F.col("biller")).alias("Biller")).alias("order"))
