"""Accounting vouchers: parse, flatten to journal lines, balance, roll up, post.

A voucher is ``{Head: {Word, Number, Attachment, Date, TranDate, Reference},
Entries: [{Explanation, AcctNumber, TransNumber, Debit, Credit, Qty, Price,
Currency, Items}]}``. Account codes are dotted (``2221.01.02``) and are
never cast; ``Items`` carries a sub-ledger code such as a customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docledger.functions.dates import parse_voucher_date
from docledger.functions.decimals import MONEY, half_even
from docledger.functions.text import empty_to_null, strip_bom, trim_ws
from docledger.operators.responses import sole_object
from docledger.operators.sizing import fenced, spread

DEC = "decimal(28,10)"
# Declared voucher schema.
VOUCHER = (
    "Head: struct<Word: string, Number: int, Attachment: int, Date: string, TranDate: string, "
    "Reference: string>, Entries: array<struct<Explanation: string, AcctNumber: string, "
    f"TransNumber: string, Debit: {DEC}, Credit: {DEC}, Qty: {DEC}, Price: {DEC}, "
    "Currency: string, Items: string>>")
AMOUNT = DecimalType(18, 2)

# The sales posting pattern: account codes of the four entries.
CASH, RECEIVABLE, REVENUE, OUTPUT_VAT = "1001", "1122", "6001", "2221.01.02"


def parse_vouchers(docs: DataFrame) -> DataFrame:
    """Add ``readable`` and the parsed ``v`` struct (null when unreadable)."""
    clean = trim_ws(strip_bom(F.col("body")))
    return spread(docs, "body").withColumn("v", fenced(sole_object(clean, VOUCHER))) \
        .withColumn("readable", F.col("v").isNotNull())


def voucher_heads(parsed: DataFrame) -> DataFrame:
    """One row per readable voucher id: head fields with the typed date."""
    h = F.col("v.Head")
    return parsed.where("readable").select(
        "voucher_id", "source", "received_at", h["Word"].alias("word"),
        h["Number"].alias("number"), h["Attachment"].alias("attachment"),
        h["Date"].alias("date_text"), parse_voucher_date(h["Date"]).alias("voucher_date"),
        parse_voucher_date(h["TranDate"]).alias("tran_date"), h["Reference"].alias("reference"),
        F.coalesce(F.size(F.col("v.Entries")), F.lit(0)).alias("entries")).distinct()


def journal_lines(parsed: DataFrame) -> DataFrame:
    """One journal line per entry of a readable voucher, entry_no from 1.

    Repeated deliveries of a voucher are identical, so duplicates are removed
    on the narrow line rows rather than on raw bodies, keyed by voucher id
    and entry number: every other column of a copy is equal, and two
    integer keys hash and compare faster than the whole row. Partial
    de-duplication before the shuffle keeps a voucher delivered very many
    times from loading one task.
    """
    h = F.col("v.Head")
    lines = parsed.where("readable").select(
        "voucher_id", "received_at", h["Word"].alias("word"), h["Number"].alias("number"),
        parse_voucher_date(h["Date"]).alias("voucher_date"),
        F.posexplode(F.col("v.Entries")).alias("_pos", "e"))
    e = F.col("e")
    out = lines.select(
        "voucher_id", (F.col("_pos") + 1).cast("int").alias("entry_no"), "word", "number",
        "voucher_date", e["AcctNumber"].alias("acct_number"), e["Currency"].alias("currency"),
        e["Items"].alias("items"), e["Debit"].try_cast(MONEY).alias("debit"),
        e["Credit"].try_cast(MONEY).alias("credit"),
        (e["Debit"] - e["Credit"]).try_cast(MONEY).alias("net"),
        e["Explanation"].alias("explanation"), "received_at")
    return out.dropDuplicates(["voucher_id", "entry_no"])


def book_entries(parsed: DataFrame) -> DataFrame:
    """Every entry of the readable vouchers with all fields of entry and head.

    Numbers are the stated ones and text is kept as written, but unset text
    (``""``) is null. Repeated deliveries count once.
    """
    h, e = F.col("h"), F.col("e")
    entries = parsed.where("readable").select(
        "voucher_id", F.col("v.Head").alias("h"), F.posexplode(F.col("v.Entries")).alias("_pos", "e"))

    def text(field: Column, name: str) -> Column:
        return empty_to_null(field).alias(name)

    return entries.select(
        "voucher_id", (F.col("_pos") + 1).cast("int").alias("entry_no"), text(h["Word"], "word"),
        h["Number"].alias("number"), h["Attachment"].alias("attachment"),
        parse_voucher_date(h["Date"]).alias("voucher_date"),
        parse_voucher_date(h["TranDate"]).alias("tran_date"), text(h["Reference"], "reference"),
        text(e["Explanation"], "explanation"), text(e["AcctNumber"], "acct_number"),
        text(e["TransNumber"], "trans_number"), e["Debit"].alias("debit"), e["Credit"].alias("credit"),
        e["Qty"].alias("qty"), e["Price"].alias("price"), text(e["Currency"], "currency"),
        text(e["Items"], "items")).dropDuplicates(["voucher_id", "entry_no"])


def balance_by_currency(lines: DataFrame) -> DataFrame:
    """Per (voucher_id, currency): entries, debit, credit, difference, two_sided, balanced."""
    g = lines.groupBy("voucher_id", "currency").agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit"),
        F.count_if((F.col("debit") != 0) & (F.col("credit") != 0)).cast("int").alias("two_sided"))
    diff = (F.col("debit") - F.col("credit")).cast(MONEY)
    return g.withColumn("difference", diff).withColumn("balanced", diff == 0) \
        .select("voucher_id", "currency", "entries", "debit", "credit", "difference",
                "two_sided", "balanced")


def booked_sales(lines: DataFrame) -> DataFrame:
    """Per voucher with an entry on the revenue account: its date, customer and revenue.

    The customer is the sub-ledger code of the receivable entries; null where they name several.
    """
    sold, owed = F.col("acct_number") == REVENUE, F.col("acct_number") == RECEIVABLE
    customers = F.when(owed, F.coalesce("items", F.lit("")))
    return lines.where(sold | owed).groupBy("voucher_id").agg(
        F.max("voucher_date").alias("voucher_date"), F.count_if(sold).alias("_sold"),
        F.when(F.min(customers) == F.max(customers), F.min(customers)).alias("customer"),
        F.sum(F.when(sold, F.col("credit"))).cast(MONEY).alias("revenue")).where("_sold > 0").drop("_sold")


def account_prefixes(acct: Column) -> Column:
    """Array of (level, prefix) for every leading run of dot-separated segments."""
    parts = F.split(acct, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda k: F.struct(k.alias("level"),
                                          F.array_join(F.slice(parts, 1, k), ".").alias("account")))


def postable(revenue: Column, vat_rate: float = 0.17) -> Column:
    """Whether the amounts of a sales voucher fit into its columns (16 digits before the point)."""
    vat = F.try_multiply(revenue, F.lit(str(vat_rate)).cast(DecimalType(4, 2)))
    return F.try_add(revenue, half_even(vat, 2)).try_cast(AMOUNT).isNotNull()


def sales_entries(revenue: Column, customer: Column, vat_rate: float = 0.17,
                  cash_share: float = 0.40) -> Column:
    """The four entries of a sales voucher as an array of structs.

    vat and cash are half-even to 2 places; the receivable takes the
    remainder, so every voucher balances. The revenue has to be ``postable``.
    """
    rev = revenue.try_cast(AMOUNT)
    vat = half_even(rev * F.lit(str(vat_rate)).cast(DecimalType(4, 2)), 2).cast(AMOUNT)
    cash = half_even((rev + vat) * F.lit(str(cash_share)).cast(DecimalType(4, 2)), 2).cast(AMOUNT)
    receivable = (rev + vat - cash).cast(AMOUNT)
    zero = F.lit(0).cast(AMOUNT)

    def entry(no: int, acct: str, items: Column, debit: Column, credit: Column) -> Column:
        return F.struct(F.lit(no).alias("entry_no"), F.lit(acct).alias("acct_number"),
                        items.alias("items"), debit.alias("debit"), credit.alias("credit"))

    return F.array(entry(1, CASH, F.lit(""), cash, zero),
                   entry(2, RECEIVABLE, F.coalesce(customer, F.lit("")), receivable, zero),
                   entry(3, REVENUE, F.lit(""), zero, rev.cast(AMOUNT)),
                   entry(4, OUTPUT_VAT, F.lit(""), zero, vat))
