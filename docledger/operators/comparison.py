"""Compare two versions of a delivery order document field by field."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docledger.functions.dates import parse_order_date
from docledger.functions.text import null_to_empty

REFERENCES = ["Customer", "Stock", "Branch", "Supermarket", "ReceiveAddress", "TransportationCostType",
              "DeliveryArea", "DeliveryType"]
DATES = ["Date", "AgreedDeliveryDate"]
VALUES = ["IsUrgent", "Count"]
TEXTS = ["Promotioner", "PromotionerTel", "SupermarketOrderNo", "SupplyOrderNo", "Explanation", "Stocker",
         "Keeper", "Biller"]
ENTRY_NUMBERS = ["Qty", "Price", "Amount", "V", "W"]
ENTRY_TEXTS = ["GoodProperty", "Unit", "Note"]


def number(value: Column) -> Column:
    """Numbers of any declared size in one type; those of over 28 digits before the point are all alike."""
    largest = F.lit("9" * 28).cast(DecimalType(28, 0))
    return F.when(value.isNotNull(), F.coalesce(value.try_cast(DecimalType(38, 10)), largest.cast(DecimalType(38, 10))))


def comparable_entry(entry: Column) -> Column:
    """What counts when entries are compared: product codes, unit, quantity, amounts and note."""
    return F.struct(
        null_to_empty(entry["Good"]["CustNumber"]).alias("owner"), null_to_empty(entry["Good"]["Number"]).alias("good"),
        null_to_empty(entry["SupermarketGood"]["Number"]).alias("retail"),
        *[null_to_empty(entry[name]).alias(name) for name in ENTRY_TEXTS],
        *[number(entry[name]).alias(name) for name in ENTRY_NUMBERS])


def compared_part(rows: DataFrame) -> DataFrame:
    """References and entries (columns of these names) with only those fields that ``comparable_order`` reads."""
    def only(value: Column, *names: str) -> Column:
        return F.struct(*[value[name].alias(name) for name in names])

    entry = F.col("entry")
    narrow = {name: only(F.col(name), "Number") for name in REFERENCES}
    narrow["entry"] = F.struct(
        only(entry["Good"], "CustNumber", "Number").alias("Good"), only(entry["SupermarketGood"], "Number").alias("SupermarketGood"),
        *[entry[name].alias(name) for name in [*ENTRY_TEXTS, *ENTRY_NUMBERS]])
    return rows.withColumns({name: value for name, value in narrow.items() if name in rows.columns})


def comparable_order(order: Column) -> Column:
    """An order document reduced to what is compared.

    References count by their number, dates and numbers by value. Unset text is
    the same as none. A date that can't be read keeps its text.
    """
    def date(text: Column) -> Column:
        return F.coalesce(parse_order_date(text).cast("string"), null_to_empty(text))

    return F.struct(
        *[null_to_empty(order[name]["Number"]).alias(name) for name in REFERENCES],
        *[date(order[name]).alias(name) for name in DATES], *[order[name].alias(name) for name in VALUES],
        *[null_to_empty(order[name]).alias(name) for name in TEXTS], number(order["UrgentRate"]).alias("UrgentRate"),
        F.transform(F.coalesce(order["Entries"], F.array()), comparable_entry).alias("Entries"))


def changed_fields(a: Column, b: Column) -> Column:
    """Names of the header fields in which two comparable orders differ, sorted. An unreadable date equals none."""
    def differs(name: str) -> Column:
        other = ~a[name].eqNullSafe(b[name])
        if name not in DATES:
            return other
        unreadable = [(x[name] != "") & F.try_to_date(x[name], "yyyy-MM-dd").isNull() for x in (a, b)]
        return reduce(Column.__or__, unreadable, other)

    names = sorted([*REFERENCES, *DATES, *VALUES, *TEXTS, "UrgentRate"])
    return F.array_compact(F.array(*[F.when(differs(name), F.lit(name)) for name in names]))


def differing_entries(a: Column, b: Column) -> Column:
    """Number of list positions at which two comparable orders have different entries, or only one has any."""
    pairs = F.zip_with(a["Entries"], b["Entries"], lambda x, y: x.eqNullSafe(y))
    return F.size(F.filter(pairs, lambda same: ~same))
