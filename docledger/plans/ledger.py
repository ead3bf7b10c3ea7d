"""Jobs over received vouchers, the chart of accounts and sales postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docledger.functions.dates import month_start
from docledger.functions.decimals import MONEY, half_even, line_amount
from docledger.operators import vouchers as op
from docledger.operators.matching import match_within_days
from docledger.operators.running import running_sum
from docledger.session import checkpoint_dir
from docledger.sources.tables import Tables

JOURNAL_COLUMNS = ["voucher_id", "entry_no", "word", "number", "voucher_date", "acct_number",
                   "currency", "items", "debit", "credit", "net"]


def parsed_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.parse_vouchers(Tables(spark, base_dir).voucher_docs)


def journal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal lines of all readable vouchers, repeats removed."""
    return op.journal_lines(parsed_vouchers(spark, base_dir))


def ingest_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One journal line per entry of each readable voucher."""
    return journal(spark, base_dir).select(*JOURNAL_COLUMNS)


def journal_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """The journal book: every received voucher entry with its head and account name.

    Entries on codes that the chart lacks have no name. Where a code occurs
    twice in the chart, the account with the smallest id names it.
    """
    names = Tables(spark, base_dir).accounts.groupBy(F.col("number").alias("acct_number")).agg(
        F.min_by("name", "acct_id").alias("acct_name"))
    return op.book_entries(parsed_vouchers(spark, base_dir)).join(names, "acct_number", "left").select(
        "voucher_id", "entry_no", "word", "number", "attachment", "voucher_date", "tran_date", "reference",
        "explanation", "acct_number", "acct_name", "trans_number", "debit", "credit", "qty", "price",
        "currency", "items")


def write_vouchers(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write journal lines, voucher heads and unreadable bodies under ``out_dir``."""
    out = out_dir.rstrip("/")
    parsed_vouchers(spark, base_dir).write.mode("overwrite").parquet(f"{out}/_parsed")
    parsed = spark.read.parquet(f"{out}/_parsed")  # each body is parsed once for all outputs
    parsed.where(~F.col("readable")).select("voucher_id", "source", "received_at", "body") \
        .dropDuplicates(["voucher_id"]).write.mode("overwrite").parquet(f"{out}/quarantine")
    op.voucher_heads(parsed).write.mode("overwrite").parquet(f"{out}/voucher_heads")
    op.journal_lines(parsed).select(*JOURNAL_COLUMNS).write.mode("overwrite") \
        .parquet(f"{out}/journal_lines")
    return spark.read.parquet(f"{out}/journal_lines")


def check_voucher_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debits, credits and difference per received voucher and currency."""
    return op.balance_by_currency(journal(spark, base_dir))


def rollup_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals at every level of the dotted account code, per currency and month."""
    lines = journal(spark, base_dir).where(F.col("voucher_date").isNotNull())
    ex = lines.select("currency", month_start("voucher_date").alias("month"), "debit", "credit",
                      F.explode(op.account_prefixes(F.col("acct_number"))).alias("p"))
    g = ex.groupBy(F.col("p.account").alias("account"), F.col("p.level").alias("level"),
                   "currency", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("debit").cast(MONEY).alias("debit"),
        F.sum("credit").cast(MONEY).alias("credit"))
    return g.select("account", F.col("level").cast("int"), "currency", "month", "lines", "debit",
                    "credit", (F.col("debit") - F.col("credit")).cast(MONEY).alias("net"))


def trial_balance_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly opening balance, debits, credits and closing balance per account and currency."""
    lines = journal(spark, base_dir).where(F.col("voucher_date").isNotNull())
    m = lines.groupBy(F.col("acct_number").alias("account"), "currency",
                      month_start("voucher_date").alias("month")).agg(
        F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit"))
    w = Window.partitionBy("account", "currency").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("debit") - F.col("credit")).over(w), F.lit(0)).cast(MONEY)
    return m.withColumn("opening", opening).select(
        "account", "currency", "month", "opening", "debit", "credit",
        (F.col("opening") + F.col("debit") - F.col("credit")).cast(MONEY).alias("closing"))


# Vouchers per chunk of a running balance: lines of one account are summed
# in pieces of at most this many voucher ids per posting day.
VOUCHER_BLOCK = 1 << 16


def _posting_chunks(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_block", F.floor(F.col("voucher_id") / VOUCHER_BLOCK))


def account_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance of each account and currency after every journal line, in posting order.

    Split by posting day and block of voucher ids, which follow the posting
    order, so the busiest accounts are summed in bounded pieces.
    """
    lines = _posting_chunks(journal(spark, base_dir).where(F.col("voucher_date").isNotNull()))
    out = running_sum(lines, ["acct_number", "currency"], ["voucher_date", "_block"],
                      ["voucher_id", "entry_no"], F.col("debit") - F.col("credit"),
                      "balance", MONEY)
    return out.select("voucher_id", "entry_no", "acct_number", "currency", "voucher_date",
                      "balance")


def voucher_number_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and repeated voucher numbers per voucher word and month."""
    heads = op.voucher_heads(parsed_vouchers(spark, base_dir)) \
        .where(F.col("voucher_date").isNotNull()) \
        .withColumn("month", month_start("voucher_date"))
    numbered = heads.where(F.col("number") > 0)
    per_number = numbered.groupBy("word", "month", "number").agg(F.count(F.lit(1)).alias("_n"))
    g = per_number.groupBy("word", "month").agg(
        F.max("number").cast("int").alias("max_number"),
        F.count(F.lit(1)).cast("int").alias("used"),
        F.count_if(F.col("_n") >= 2).cast("int").alias("repeated"))
    unassigned = heads.where(F.col("number") == 0).groupBy("word", "month") \
        .agg(F.count(F.lit(1)).alias("unassigned"))
    return g.join(unassigned, ["word", "month"], "left").select(
        "word", "month", "max_number", "used",
        (F.col("max_number") - F.col("used")).cast("int").alias("missing"), "repeated",
        F.coalesce(F.col("unassigned"), F.lit(0)).cast("bigint").alias("unassigned"))


def _chart_flags(accounts: DataFrame) -> DataFrame:
    """Per account number: any disabled row, any non-detail row."""
    return accounts.groupBy(F.col("number").alias("_acct")).agg(
        F.max(F.col("disabled").cast("int")).alias("_disabled"),
        F.max((~F.col("is_detail")).cast("int")).alias("_not_detail"))


def unknown_account_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journal lines posted to missing, disabled or non-detail account codes."""
    t = Tables(spark, base_dir)
    chart = _chart_flags(t.accounts)
    j = journal(spark, base_dir).join(chart, F.col("acct_number") == F.col("_acct"), "left")
    problem = F.when(F.col("_acct").isNull(), F.lit("unknown")) \
        .when(F.col("_disabled") == 1, F.lit("disabled")) \
        .when(F.col("_not_detail") == 1, F.lit("not_detail"))
    return j.withColumn("problem", problem).where(F.col("problem").isNotNull()) \
        .select("voucher_id", "entry_no", "acct_number", "problem")


def _receivable_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    a = F.col("acct_number")
    return journal(spark, base_dir).where((a == op.RECEIVABLE) | a.startswith(op.RECEIVABLE + "."))


def receivable_by_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outstanding receivable per sub-ledger code and currency."""
    g = _receivable_lines(spark, base_dir).groupBy("items", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("debit").cast(MONEY).alias("debit"),
        F.sum("credit").cast(MONEY).alias("credit"), F.max("voucher_date").alias("last_date"))
    return g.select("items", "currency", "lines", "debit", "credit",
                    (F.col("debit") - F.col("credit")).cast(MONEY).alias("outstanding"),
                    "last_date")


def fifo_receivable_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle each sub-ledger's receivable charges by its payments, oldest first."""
    lines = _receivable_lines(spark, base_dir).where(F.col("voucher_date").isNotNull())
    key = ["items", "currency"]
    paid = lines.where(F.col("net") < 0).groupBy(*key) \
        .agg(F.sum(-F.col("net")).cast(MONEY).alias("_paid"))
    charges = _posting_chunks(lines.where(F.col("net") > 0))
    run = running_sum(charges, key, ["voucher_date", "_block"], ["voucher_id", "entry_no"],
                      F.col("net"), "_through", MONEY)
    j = run.join(paid.select(*[F.col(k).alias(f"_p_{k}") for k in key], "_paid"),
                 [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in key], "left")
    before = F.col("_through") - F.col("net")
    avail = F.greatest(F.coalesce(F.col("_paid"), F.lit(0)) - before, F.lit(0))
    settled = F.least(F.col("net"), avail).cast(MONEY)
    return j.select("voucher_id", "entry_no", "items", "currency", "voucher_date",
                    F.col("net").cast(MONEY).alias("amount"), settled.alias("settled"),
                    (F.col("net") - settled).cast(MONEY).alias("open"))


def vat_rate_check(spark: SparkSession, base_dir: str, rate: str = "0.17") -> DataFrame:
    """Vouchers whose output VAT is not ``rate`` of their revenue."""
    lines = journal(spark, base_dir)
    cd = F.col("credit") - F.col("debit")
    a = F.col("acct_number")
    g = lines.groupBy("voucher_id").agg(
        F.sum(F.when(a == op.REVENUE, cd)).cast(MONEY).alias("revenue"),
        F.sum(F.when(a == op.OUTPUT_VAT, cd)).cast(MONEY).alias("vat"),
        F.count_if(a == op.REVENUE).alias("_r"), F.count_if(a == op.OUTPUT_VAT).alias("_v"))
    expected = half_even(F.try_multiply(F.col("revenue"), F.lit(rate).cast(DecimalType(4, 2))), 2).try_cast(MONEY)
    return g.where((F.col("_r") > 0) & (F.col("_v") > 0)).select(
        "voucher_id", "revenue", "vat", expected.alias("expected"),
        (F.col("vat") - expected).cast(MONEY).alias("difference"),
        (F.col("vat") == expected).alias("ok"))


def duplicate_voucher_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different voucher ids carrying the same voucher (date, word and entries)."""
    heads = parsed_vouchers(spark, base_dir).where("readable").select(
        "voucher_id",
        F.sha2(F.to_json(F.struct(
            F.col("v.Head.Word").alias("w"), F.col("v.Head.Date").alias("d"),
            F.transform(F.coalesce(F.col("v.Entries"), F.array()), lambda e: F.struct(
                e["AcctNumber"].alias("a"), e["Debit"].alias("dr"), e["Credit"].alias("cr"),
                e["Currency"].alias("c"), e["Items"].alias("i"))).alias("e"))), 256)
        .alias("_digest")).distinct()
    g = heads.groupBy("_digest").agg(F.min("voucher_id").alias("first_voucher_id"),
                                     F.count(F.lit(1)).cast("int").alias("copies"))
    return g.where(F.col("copies") >= 2).select("first_voucher_id", "copies")


def sales_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery order with a priced line: order fields and its revenue."""
    t = Tables(spark, base_dir)
    rev = t.delivery_lines.where(F.col("qty").isNotNull() & F.col("price").isNotNull()) \
        .groupBy("order_id").agg(F.sum(line_amount(F.col("qty"), F.col("price")))
                                 .cast(MONEY).alias("revenue"))
    return t.delivery_orders.select("order_id", "bill_no", "bill_date", "customer_number") \
        .join(rev, "order_id")


def post_sales_vouchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four journal entries per delivered order: cash, receivable, revenue, output VAT.

    Orders whose amounts don't fit into a voucher are left out; ``write_sales_vouchers`` sets them aside.
    """
    s = sales_vouchers(spark, base_dir).where(op.postable(F.col("revenue")))
    ex = s.select("order_id", F.explode(op.sales_entries(F.col("revenue"),
                                                         F.col("customer_number"))).alias("e"))
    return ex.select("order_id", F.col("e.entry_no").cast("int").alias("entry_no"),
                     "e.acct_number", "e.items", "e.debit", "e.credit")


def write_sales_vouchers(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write one voucher document per order in the voucher wire schema.

    Orders whose amounts don't fit into a voucher go to the subfolder ``_too_large``.
    """
    orders = sales_vouchers(spark, base_dir)
    fits = op.postable(F.col("revenue"))
    s = orders.where(fits)
    entries = F.transform(op.sales_entries(F.col("revenue"), F.col("customer_number")),
                          lambda e: F.struct(
                              F.lit("").alias("Explanation"), e["acct_number"].alias("AcctNumber"),
                              F.lit("").alias("TransNumber"), e["debit"].alias("Debit"),
                              e["credit"].alias("Credit"), F.lit(0).cast("decimal(18,2)")
                              .alias("Qty"), F.lit(0).cast("decimal(18,2)").alias("Price"),
                              F.lit("RMB").alias("Currency"), e["items"].alias("Items")))
    head = F.struct(F.lit("记").alias("Word"), F.lit(0).alias("Number"),
                    F.lit(0).alias("Attachment"),
                    F.date_format("bill_date", "yyyy-MM-dd").alias("Date"),
                    F.date_format("bill_date", "yyyy-MM-dd").alias("TranDate"),
                    F.concat(F.lit("sales order "), F.col("bill_no")).alias("Reference"))
    s.select(head.alias("Head"), entries.alias("Entries")).write.mode("overwrite").json(out_dir)
    orders.where(~fits).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_too_large")


def match_vouchers_to_orders(spark: SparkSession, base_dir: str, lines: DataFrame | None = None,
                             max_days: int = 3) -> DataFrame:
    """Booked sales vouchers matched one to one with delivered orders by customer, revenue and date.

    ``lines`` are journal lines as ``ingest_vouchers`` returns them; by default those of the
    received vouchers. A voucher may be dated up to ``max_days`` days after its order.
    """
    orders = sales_vouchers(spark, base_dir).where(op.postable(F.col("revenue"))).select(
        F.col("order_id").alias("id"), F.to_date("bill_date").alias("day"),
        F.col("customer_number").alias("customer"), "revenue")
    booked = op.booked_sales(journal(spark, base_dir) if lines is None else lines).select(
        F.col("voucher_id").alias("id"), F.col("voucher_date").alias("day"), "customer", "revenue")
    return match_within_days(orders, booked, ["customer", "revenue"], max_days).select(
        F.col("left_id").alias("order_id"), F.col("right_id").alias("voucher_id"), "outcome", "fits")


def sales_vs_ledger_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of delivered orders against revenue booked on account 6001, per day."""
    delivered = sales_vouchers(spark, base_dir).groupBy(F.to_date("bill_date").alias("day")) \
        .agg(F.sum("revenue").cast(MONEY).alias("delivered"))
    booked = journal(spark, base_dir) \
        .where((F.col("acct_number") == op.REVENUE) & F.col("voucher_date").isNotNull()) \
        .groupBy(F.col("voucher_date").alias("day")) \
        .agg(F.sum(F.col("credit") - F.col("debit")).cast(MONEY).alias("booked"))
    j = delivered.join(booked, "day", "full")
    d = F.coalesce(F.col("delivered"), F.lit(0)).cast(MONEY)
    b = F.coalesce(F.col("booked"), F.lit(0)).cast(MONEY)
    return j.select("day", d.alias("delivered"), b.alias("booked"), (d - b).cast(MONEY)
                    .alias("difference"))


def _resolved_chart(accounts: DataFrame) -> DataFrame:
    """One node per account number (smallest acct_id wins) with its parent code."""
    w = Window.partitionBy("number").orderBy("acct_id")
    return accounts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
        .select("number", "parent_number")


def account_ancestry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's chain of parents: path from the top, depth, root, broken, cyclic.

    Chains are extended one parent per round by a join with the chart until
    every chain has ended; the number of rounds is the deepest chain, not
    fixed in advance. Lineage is cut with a checkpoint every few rounds.
    """
    t = Tables(spark, base_dir)
    nodes = _resolved_chart(t.accounts)
    parents = nodes.select(F.col("number").alias("_p"), F.col("parent_number").alias("_pp"))
    state = nodes.select("number", F.array("number").alias("chain"),
                         F.col("parent_number").alias("next"),
                         F.lit(False).alias("broken"), F.lit(False).alias("cyclic"),
                         F.col("parent_number").isNull().alias("done"))
    rounds = 0
    while state.where(~F.col("done")).limit(1).count() > 0:
        j = state.join(parents, F.col("next") == F.col("_p"), "left")
        active = ~F.col("done")
        missing = active & F.col("_p").isNull()
        cycle = active & ~missing & F.array_contains(F.col("chain"), F.col("next"))
        extend = active & ~missing & ~cycle
        state = j.select(
            "number",
            F.when(extend, F.concat(F.col("chain"), F.array(F.col("next")))).otherwise(
                F.col("chain")).alias("chain"),
            F.when(extend, F.col("_pp")).otherwise(F.col("next")).alias("next"),
            (F.col("broken") | missing).alias("broken"),
            (F.col("cyclic") | cycle).alias("cyclic"),
            (F.col("done") | missing | cycle | (extend & F.col("_pp").isNull())).alias("done"))
        rounds += 1
        if rounds % 8 == 0:
            checkpoint_dir(spark)
            state = state.checkpoint()
    path = F.reverse(F.col("chain"))
    return state.select("number", F.size("chain").cast("int").alias("depth"),
                        F.element_at(path, 1).alias("root"), path.alias("path"),
                        "broken", "cyclic")


def account_tree_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit per chart account including all its descendants, per currency.

    Each line is attributed to every account on its account's parent chain.
    """
    chains = account_ancestry(spark, base_dir).select(F.col("number").alias("_acct"), "path")
    lines = journal(spark, base_dir).join(chains, F.col("acct_number") == F.col("_acct"))
    ex = lines.select("currency", "debit", "credit", F.explode("path").alias("number"))
    g = ex.groupBy("number", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("debit").cast(MONEY).alias("debit"),
        F.sum("credit").cast(MONEY).alias("credit"))
    return g.withColumn("net", (F.col("debit") - F.col("credit")).cast(MONEY))


# Reference SQL (DuckDB dialect) for the jobs above that read flat columns only.

POST_SALES_VOUCHERS_SQL = """
WITH s AS (
  SELECT o.order_id, o.customer_number,
         CAST(sum(round_even(CAST(l.qty AS DECIMAL(20,6)) * CAST(l.price AS DECIMAL(18,6)), 2))
              AS DECIMAL(18,2)) AS revenue
  FROM delivery_orders o JOIN delivery_lines l USING (order_id)
  WHERE l.qty IS NOT NULL AND l.price IS NOT NULL GROUP BY 1, 2
),
v AS (SELECT *, CAST(round_even(revenue * CAST(0.17 AS DECIMAL(4,2)), 2) AS DECIMAL(18,2)) AS vat FROM s),
c AS (SELECT *, CAST(round_even((revenue + vat) * CAST(0.40 AS DECIMAL(4,2)), 2) AS DECIMAL(18,2))
             AS cash FROM v)
SELECT order_id, 1 AS entry_no, '1001' AS acct_number, '' AS items, cash AS debit,
       CAST(0 AS DECIMAL(18,2)) AS credit FROM c
UNION ALL SELECT order_id, 2, '1122', coalesce(customer_number, ''),
       CAST(revenue + vat - cash AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)) FROM c
UNION ALL SELECT order_id, 3, '6001', '', CAST(0 AS DECIMAL(18,2)), revenue FROM c
UNION ALL SELECT order_id, 4, '2221.01.02', '', CAST(0 AS DECIMAL(18,2)), vat FROM c
"""

ACCOUNT_ANCESTRY_SQL = """
WITH RECURSIVE node AS (
  SELECT number, parent_number FROM accounts
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY acct_id) = 1
),
walk(number, chain, next, broken, cyclic) AS (
  SELECT number, [number], parent_number, FALSE, FALSE FROM node
  UNION ALL
  SELECT w.number,
         CASE WHEN n.number IS NOT NULL AND NOT list_contains(w.chain, w.next)
              THEN list_append(w.chain, w.next) ELSE w.chain END,
         CASE WHEN n.number IS NOT NULL AND NOT list_contains(w.chain, w.next) THEN n.parent_number END,
         n.number IS NULL, n.number IS NOT NULL AND list_contains(w.chain, w.next)
  FROM walk w LEFT JOIN node n ON n.number = w.next
  WHERE w.next IS NOT NULL AND NOT w.broken AND NOT w.cyclic
),
last AS (
  SELECT * FROM walk
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY len(chain) DESC, broken DESC, cyclic DESC) = 1
)
SELECT number, CAST(len(chain) AS INTEGER) AS depth, list_reverse(chain)[1] AS root,
       list_reverse(chain) AS path, broken, cyclic FROM last
"""
