"""Jobs over delivery orders and their lines: publishing, sales and logistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docledger.functions.dates import month_start
from docledger.functions.decimals import MEASURE, MONEY, half_even, line_amount, price_per_piece
from docledger.operators import orders as op
from docledger.operators.measures import attach_goods, measure_lines, pieces
from docledger.operators.pairs import pairs_within
from docledger.operators.running import running_sum
from docledger.operators.vehicles import load_vehicles
from docledger.operators.versions import current_goods, current_orders
from docledger.session import materialized
from docledger.sources.tables import Tables



def _zero_money():
    return F.lit(0).cast(MONEY)


def _zero_measure():
    return F.lit(0).cast(MEASURE)


def _current_measured_lines(t: Tables, order_cols: list[str]) -> DataFrame:
    lines = op.current_order_lines(t.delivery_orders, t.delivery_lines, order_cols)
    return op.measured_lines(lines, t.goods)


def _current_amount_lines(t: Tables, order_cols: list[str]) -> DataFrame:
    lines = op.current_order_lines(t.delivery_orders, t.delivery_lines, order_cols)
    return lines.withColumn("amount", line_amount(F.col("qty"), F.col("price")))


def _current_order_amounts(t: Tables) -> DataFrame:
    """Current orders with their total line amount (null when no priced line)."""
    cur = current_orders(t.delivery_orders)
    amounts = t.delivery_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount(F.col("qty"), F.col("price"))).alias("amount"))
    return cur.join(amounts, "order_id", "left")


def publish_delivery_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals of the published delivery order documents, one row per order."""
    t = Tables(spark, base_dir)
    orders = t.delivery_orders.select("order_id", "bill_no")
    lines = op.lines_of_orders(orders, t.delivery_lines, [])
    totals = op.order_totals(op.measured_lines(lines, t.goods))
    return orders.join(totals, "order_id", "left").select(
        "order_id", "bill_no",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("int").alias("line_count"),
        "amount", "cases", "weight_t", "volume_m3",
        F.coalesce(F.col("flagged_lines"), F.lit(0)).cast("int").alias("flagged_lines"))


def order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interface's delivery order documents (column ``order``), one per order."""
    t = Tables(spark, base_dir)
    return documents_of(t, t.delivery_orders)


def documents_of(t: Tables, orders: DataFrame, part: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The documents of the given orders, with their lines and references from the tables.

    ``part`` gets the headers and the entries before they are shuffled, and can
    leave out fields that the caller doesn't need.
    """
    headers = op.enrich_headers(orders, t.base_items)
    entries = op.line_documents(op.lines_of_orders(orders, t.delivery_lines, []), t.goods)
    return op.order_document(op.assemble_orders(part(headers), part(entries)))


def write_delivery_orders(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write one JSON order document per line of output, replacing earlier runs.

    Unset numbers are written as nulls, so every document has all its fields.
    """
    order_documents(spark, base_dir).select("order.*").write.mode("overwrite") \
        .option("ignoreNullFields", "false").json(out_dir)


def daily_customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines and sales amount per customer and bill day (current orders)."""
    o = _current_order_amounts(Tables(spark, base_dir))
    return o.groupBy("customer_number", F.to_date("bill_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("amount").cast(MONEY).alias("amount"))


def _current_orders_with_totals(t: Tables) -> DataFrame:
    cur = current_orders(t.delivery_orders)
    lines = op.lines_of_orders(cur, t.delivery_lines, [])
    totals = op.order_totals(op.measured_lines(lines, t.goods))
    return cur.join(totals, "order_id", "left")


def area_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases, tonnage and volume per delivery area and agreed delivery day."""
    o = _current_orders_with_totals(Tables(spark, base_dir)) \
        .where(F.col("agreed_delivery_date").isNotNull())
    return o.groupBy("area_number", F.to_date("agreed_delivery_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("cases"), _zero_measure()).cast(MEASURE).alias("cases"),
        F.coalesce(F.sum("weight_t"), _zero_measure()).cast(MEASURE).alias("weight_t"),
        F.coalesce(F.sum("volume_m3"), _zero_measure()).cast(MEASURE).alias("volume_m3"),
        F.coalesce(F.sum("flagged_lines"), F.lit(0)).cast("bigint").alias("flagged_lines"))


def plan_vehicle_loads(spark: SparkSession, base_dir: str, most_tonnes: int = 20, most_m3: int = 60) -> DataFrame:
    """Put each delivery area's orders of a day on vehicles that carry them within weight and volume limits.

    An order travels whole; one above a limit travels alone. No two vehicles of
    an area and day could carry their orders together.
    """
    def known(total: str) -> Column:
        return F.greatest(F.coalesce(F.col(total), _zero_measure()), _zero_measure()).cast(MEASURE).alias(total)

    def load(total: str, most: int) -> Column:  # in ten thousandths; what is above the limit needn't be told apart
        return (F.least(F.col(total), F.lit(most + 1)) * 10_000).cast("long")

    orders = _current_orders_with_totals(Tables(spark, base_dir)).where(F.col("agreed_delivery_date").isNotNull()) \
        .select("order_id", "area_number", F.to_date("agreed_delivery_date").alias("day"), known("weight_t"), known("volume_m3"))
    orders = materialized(orders.withColumn("load_weight", load("weight_t", most_tonnes))
                          .withColumn("load_volume", load("volume_m3", most_m3)))
    return load_vehicles(orders, ["area_number", "day"], most_tonnes * 10_000, most_m3 * 10_000) \
        .select("order_id", "area_number", "day", "vehicle_no", "weight_t", "volume_m3")


def rolling_area_weight_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily tonnage per area with its trailing seven-calendar-day total."""
    daily = area_daily_load(spark, base_dir).select("area_number", "day", "weight_t")
    w = Window.partitionBy("area_number").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("weight_7d", F.sum("weight_t").over(w).cast(MEASURE))


def store_monthly_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, sales amount and tonnage per receiving store and month."""
    o = _current_orders_with_totals(Tables(spark, base_dir))
    return o.groupBy("store_number", month_start("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), _zero_money()).cast(MONEY).alias("amount"),
        F.coalesce(F.sum("weight_t"), _zero_measure()).cast(MEASURE).alias("weight_t"))


def top_goods_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest sales amount in each month.

    Amounts are summed per (month, product) first, so a hot product is one
    row per month before ranking; ``row_number() <= 10`` lets Catalyst keep
    only the top rows per month in each partition before the shuffle.
    """
    lines = _current_amount_lines(Tables(spark, base_dir), ["bill_date"]) \
        .where(F.col("qty").isNotNull() & F.col("price").isNotNull())
    per = lines.groupBy(month_start("bill_date").alias("month"), "cust_number", "good_number") \
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
    w = Window.partitionBy("month").orderBy(F.col("amount").desc(), "cust_number", "good_number")
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10) \
        .select("month", F.col("rank").cast("int"), "cust_number", "good_number", "amount")


def dormant_stores(spark: SparkSession, base_dir: str, since: str = "2024-11-01") -> DataFrame:
    """Stores with no current order since ``since``, with their last delivery."""
    t = Tables(spark, base_dir)
    stores = t.base_items.where(F.col("item_class") == "store") \
        .select(F.col("number").alias("store_number")).distinct()
    per = current_orders(t.delivery_orders).groupBy("store_number").agg(
        F.max("bill_date").alias("last_bill_date"), F.count(F.lit(1)).alias("orders"))
    return stores.join(per, "store_number", "left").where(
        F.col("last_bill_date").isNull() | (F.col("last_bill_date") < F.to_timestamp(F.lit(since)))
    ).select("store_number", F.col("last_bill_date"),
             F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))


def _position_quantile(df: DataFrame, group: list[str], value: str, n_col: str) -> DataFrame:
    """Value at position ceil(n/2) of each group's ascending values.

    Works on a (group, value, count) histogram, so a group holding a large
    share of the rows is reduced to its distinct values before any sort.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)) \
        .withColumn(n_col, F.sum("_c").over(Window.partitionBy(*group)))
    target = F.ceil(F.col(n_col) / 2)
    return cum.where(F.col("_cum") >= target).groupBy(*group).agg(
        F.min(value).alias("_median"), F.first(n_col).alias(n_col))


def lead_time_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from bill date to agreed delivery per customer: range, median, early ones."""
    o = current_orders(Tables(spark, base_dir).delivery_orders) \
        .where(F.col("agreed_delivery_date").isNotNull()) \
        .select("customer_number",
                F.date_diff(F.to_date("agreed_delivery_date"), F.to_date("bill_date")).alias("lead"))
    stats = o.groupBy("customer_number").agg(
        F.count(F.lit(1)).alias("orders"), F.min("lead").cast("int").alias("min_days"),
        F.max("lead").cast("int").alias("max_days"),
        F.count_if(F.col("lead") < 0).alias("before_bill"))
    med = _position_quantile(o, ["customer_number"], "lead", "_n")
    return stats.join(med, "customer_number").select(
        "customer_number", "orders", "min_days", F.col("_median").cast("int").alias("median_days"),
        "max_days", "before_bill")


def urgent_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of urgent orders per month, orders of unknown urgency kept apart."""
    o = current_orders(Tables(spark, base_dir).delivery_orders)
    g = o.groupBy(month_start("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_urgent")).alias("urgent"),
        F.count_if(F.col("is_urgent").isNull()).alias("unknown"))
    known = F.col("orders") - F.col("unknown")
    return g.withColumn("share", F.when(known > 0, F.col("urgent") / known).cast("double"))


def price_below_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines sold below the product's minimum (per-piece) price; gifts excluded."""
    t = Tables(spark, base_dir)
    lines = t.delivery_lines.where(F.col("price").isNotNull()
                                   & ~F.col("good_property").eqNullSafe("赠品"))
    g = attach_goods(lines, current_goods(t.goods), ("min_unit", "main_unit", "coef", "min_price"))
    unit_price = F.when(F.col("unit") == F.col("g_min_unit"), F.col("price")) \
        .when(F.col("unit") == F.col("g_main_unit"), price_per_piece(F.col("price"), F.col("g_coef")))
    out = g.withColumn("unit_price", unit_price.cast(DecimalType(38, 10)))
    return out.where((F.col("g_min_price") > 0) & (F.col("unit_price") < F.col("g_min_price"))) \
        .select("line_id", "order_id", "cust_number", "good_number", "unit_price",
                F.col("g_min_price").cast(DecimalType(28, 10)).alias("min_price"))


# Lines per piece of a per-product comparison: lines of one product, unit and
# bill day are compared in blocks of at most this many line ids.
LINE_BLOCK = 1 << 16


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of a product's regular selling price per unit, in bill-date order.

    A hot product would put all its lines in one window task, so the
    comparison with the preceding line runs per (product, unit, bill day,
    block of line ids); the first line of a piece is compared with the last
    line of the product's previous piece, found from a small per-piece table.
    """
    t = Tables(spark, base_dir)
    lines = op.current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date"]) \
        .where(F.col("price").isNotNull() & F.col("unit").isNotNull()
               & (F.col("good_property") == "正品")) \
        .select("line_id", "cust_number", "good_number", "unit", "bill_date", "price",
                F.floor(F.col("line_id") / LINE_BLOCK).alias("_block"))
    key = ["cust_number", "good_number", "unit"]
    piece = ["bill_date", "_block"]
    per_piece = lines.groupBy(*key, *piece).agg(
        F.max(F.struct("line_id", "price"))["price"].alias("_last_price"))
    w_pieces = Window.partitionBy(*key).orderBy(*piece)
    carry = per_piece.withColumn("_carry", F.lag("_last_price").over(w_pieces)).drop("_last_price")
    w_in = Window.partitionBy(*key, *piece).orderBy("line_id")
    within = lines.withColumn("_prev", F.lag("price").over(w_in))
    j = within.join(carry.select(*[F.col(k).alias(f"_{k}") for k in key + piece], "_carry"),
                    [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
                    + [F.col(k) == F.col(f"_{k}") for k in piece], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return j.withColumn("prev_price", prev) \
        .where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price"))) \
        .select("line_id", "cust_number", "good_number", "unit", "bill_date", "prev_price", "price")


def goods_pairs(spark: SparkSession, base_dir: str, min_orders: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` current orders.

    A pair can only reach the threshold if both products do, so products
    below it are dropped before pairs are formed within each order. A large
    order's products are paired block by block, in many tasks.
    """
    t = Tables(spark, base_dir)
    items = op.current_order_lines(t.delivery_orders, t.delivery_lines, []) \
        .select("order_id", "cust_number", "good_number").distinct()
    frequent = items.groupBy("cust_number", "good_number").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= min_orders).drop("_n")
    kept = items.join(frequent, ["cust_number", "good_number"], "left_semi")
    pairs = pairs_within(kept, "order_id", ["cust_number", "good_number"]).select(
        F.col("a.cust_number").alias("cust_a"), F.col("a.good_number").alias("good_a"),
        F.col("b.cust_number").alias("cust_b"), F.col("b.good_number").alias("good_b"))
    return pairs.groupBy("cust_a", "good_a", "cust_b", "good_b") \
        .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines repeated within one order with the same product, unit, property, qty and price."""
    keys = ["order_id", "cust_number", "good_number", "unit", "good_property", "qty", "price"]
    return Tables(spark, base_dir).delivery_lines.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.min("line_id").alias("first_line_id")) \
        .where(F.col("copies") >= 2)


def master_data_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and orders referencing missing orders, products, stores or customers."""
    t = Tables(spark, base_dir)
    lines, orders = t.delivery_lines, t.delivery_orders
    orphan = lines.join(orders.select("order_id"), "order_id", "left_anti").select(
        F.lit("orphan_line").alias("kind"), F.col("line_id").alias("ref_id"),
        F.lit(None).cast("string").alias("code"))
    keys = t.goods.select(F.col("cust_number").alias("_c"), F.col("number").alias("_n")).distinct()
    unknown_good = lines.join(keys, (F.col("cust_number") == F.col("_c"))
                              & (F.col("good_number") == F.col("_n")), "left_anti").select(
        F.lit("unknown_good").alias("kind"), F.col("line_id").alias("ref_id"),
        F.col("good_number").alias("code"))

    def codes(cls: str) -> DataFrame:
        return t.base_items.where(F.col("item_class") == cls) \
            .select(F.col("number").alias("_code")).distinct()

    unknown_store = orders.where(F.col("store_number").isNotNull() & (F.col("store_number") != "")) \
        .join(codes("store"), F.col("store_number") == F.col("_code"), "left_anti").select(
            F.lit("unknown_store").alias("kind"), F.col("order_id").alias("ref_id"),
            F.col("store_number").alias("code"))
    unknown_customer = orders.join(codes("customer"), F.col("customer_number") == F.col("_code"),
                                   "left_anti").select(
        F.lit("unknown_customer").alias("kind"), F.col("order_id").alias("ref_id"),
        F.col("customer_number").alias("code"))
    return orphan.unionByName(unknown_good).unionByName(unknown_store) \
        .unionByName(unknown_customer)


def reissued_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bill numbers carried by more than one order, with first and current order."""
    o = Tables(spark, base_dir).delivery_orders
    g = o.groupBy("bill_no").agg(
        F.count(F.lit(1)).cast("int").alias("orders"),
        F.min(F.struct("modified_at", "order_id")).alias("_first"),
        F.max(F.struct("modified_at", "order_id")).alias("_cur"))
    return g.where(F.col("orders") >= 2).select(
        "bill_no", "orders", F.col("_first.order_id").alias("first_order_id"),
        F.col("_cur.order_id").alias("current_order_id"),
        F.timestamp_diff("HOUR", F.col("_first.modified_at"), F.col("_cur.modified_at"))
        .cast("bigint").alias("span_hours"))


def customer_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per customer and month against the previous calendar month."""
    o = _current_order_amounts(Tables(spark, base_dir))
    m = o.groupBy("customer_number", month_start("bill_date").alias("month")).agg(
        F.coalesce(F.sum("amount"), _zero_money()).cast(MONEY).alias("amount"))
    prev = m.select("customer_number", F.add_months("month", 1).alias("month"),
                    F.col("amount").alias("prev_amount"))
    j = m.join(prev, ["customer_number", "month"], "left")
    change = (F.col("amount") - F.col("prev_amount")).cast(MONEY)
    # a share of amounts from 10^18 is left out
    pct = half_even(change.try_cast(DecimalType(22, 2)) * 100
                    / F.when(F.col("prev_amount") != 0, F.col("prev_amount"))
                    .try_cast(DecimalType(20, 2)), 2)
    return j.select("customer_number", "month", "amount", "prev_amount",
                    change.alias("change"), pct.cast(MONEY).alias("change_pct"))


def store_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """How regularly each store orders: active days, longest gap, mean gap, last day."""
    o = current_orders(Tables(spark, base_dir).delivery_orders) \
        .where(F.col("store_number").isNotNull() & (F.col("store_number") != ""))
    days = o.select("store_number", F.to_date("bill_date").alias("day")).distinct()
    w = Window.partitionBy("store_number").orderBy("day")
    gaps = days.withColumn("_gap", F.date_diff("day", F.lag("day").over(w)))
    g = gaps.groupBy("store_number").agg(
        F.count(F.lit(1)).cast("int").alias("order_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.max("_gap").cast("int").alias("max_gap_days"))
    span = F.date_diff("last_day", "first_day").cast(DecimalType(10, 0))
    mean = half_even(span / (F.col("order_days") - 1).cast(DecimalType(10, 0)), 2)
    return g.withColumn("mean_gap_days",
                        F.when(F.col("order_days") > 1, mean).cast(DecimalType(10, 2)))


def sales_rollup_customer_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sales with subtotals by customer, supermarket and store.

    One aggregation with four grouping sets; ``grouping()`` tells a subtotal
    row apart from a real null code.
    """
    o = _current_order_amounts(Tables(spark, base_dir)) \
        .withColumn("year", F.year("bill_date"))
    cols = ["customer_number", "supermarket_number", "store_number"]
    r = o.rollup("year", *cols).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), _zero_money()).cast(MONEY).alias("amount"),
        F.grouping("year").alias("_gy"),
        *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(cols)])
    level = (3 - F.col("_g0") - F.col("_g1") - F.col("_g2")).cast("int")
    return r.where(F.col("_gy") == 0).select(
        F.col("year").cast("int"), level.alias("level"), *cols, "orders", "amount")


STORAGE_UNKNOWN = "unknown"


def storage_type_monthly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cases, tonnage and volume per storage type (ambient, chilled, frozen)."""
    t = Tables(spark, base_dir)
    lines = op.current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date"])
    g = attach_goods(lines, current_goods(t.goods),
                     ("min_unit", "main_unit", "coef", "main_unit_weight", "main_unit_v",
                      "stock_type"))
    m = measure_lines(g)
    st = F.regexp_replace(F.col("g_stock_type"), r"(?U)^\s+|\s+$", "")
    st = F.when(st.isNull() | (st == ""), F.lit(STORAGE_UNKNOWN)).otherwise(st)
    return m.groupBy(month_start("bill_date").alias("month"), st.alias("stock_type")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("cases"), _zero_measure()).cast(MEASURE).alias("cases"),
        F.coalesce(F.sum("weight_t"), _zero_measure()).cast(MEASURE).alias("weight_t"),
        F.coalesce(F.sum("volume_m3"), _zero_measure()).cast(MEASURE).alias("volume_m3"))


def goods_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A/B/C class of each owner's products by cumulative share of sales amount.

    Products are ranked by amount within their owner. The running totals
    are split by an amount band (a monotone bucket of the amount), so an
    owner holding most products is not summed in one task.
    """
    lines = _current_amount_lines(Tables(spark, base_dir), []).where(
        F.col("qty").isNotNull() & F.col("price").isNotNull()
        & F.col("cust_number").isNotNull() & F.col("good_number").isNotNull())
    per = lines.groupBy("cust_number", "good_number") \
        .agg(F.sum("amount").cast(MONEY).alias("amount")).where(F.col("amount") > 0)
    band = (-F.floor(F.log10(F.col("amount").cast("double")) * 16)).cast("int")
    per = per.withColumn("_band", band).withColumn("_neg", -F.col("amount"))
    order = ["_neg", "good_number"]
    ranked = running_sum(per, ["cust_number"], "_band", order, F.lit(1).cast("bigint"), "rank",
                         "bigint")
    cum = running_sum(ranked, ["cust_number"], "_band", order, F.col("amount"), "_cum",
                      DecimalType(38, 2))
    totals = per.groupBy(F.col("cust_number").alias("_owner")) \
        .agg(F.sum("amount").cast(DecimalType(38, 2)).alias("_total"))
    out = cum.join(totals, F.col("cust_number") == F.col("_owner"))
    before = (F.col("_cum") - F.col("amount")).cast(DecimalType(38, 2))
    total = F.col("_total")
    share = half_even(F.col("_cum").try_cast(DecimalType(20, 2)) / total.try_cast(DecimalType(20, 2)), 6)
    abc = F.when(before * 100 < total * 80, F.lit("A")) \
        .when(before * 100 < total * 95, F.lit("B")).otherwise(F.lit("C"))
    return out.select("cust_number", "good_number", "amount", F.col("rank").cast("int"),
                      share.cast(DecimalType(38, 6)).alias("cum_share"), abc.alias("abc"))


def new_stores_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and month: active stores and stores receiving their first order."""
    o = current_orders(Tables(spark, base_dir).delivery_orders) \
        .where(F.col("store_number").isNotNull() & (F.col("store_number") != "")) \
        .withColumn("month", month_start("bill_date"))
    first = o.groupBy("store_number").agg(
        F.min(F.struct("bill_date", "order_id", "customer_number")).alias("_f"))
    first = first.select("store_number", month_start("_f.bill_date").alias("_first_month"),
                         F.col("_f.customer_number").alias("_first_customer"))
    j = o.join(first, "store_number")
    is_new = (F.col("month") == F.col("_first_month")) & \
        (F.col("customer_number") == F.col("_first_customer"))
    return j.groupBy("customer_number", "month").agg(
        F.countDistinct("store_number").alias("active_stores"),
        F.countDistinct(F.when(is_new, F.col("store_number"))).alias("new_stores"))


def inventory_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly pieces received by import against pieces delivered, with a running position."""
    from docledger.operators.intake import run_intake

    t = Tables(spark, base_dir)
    staged = run_intake(t.intake_requests, t.erp_users, t.goods).staged
    ins = staged.groupBy(F.col("GoodNumber").alias("good_number"),
                         month_start("received_at").alias("month")) \
        .agg(F.sum("qty").alias("in_qty"))
    lines = op.current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date"]) \
        .where(F.col("qty").isNotNull())
    g = attach_goods(lines, current_goods(t.goods), ("min_unit", "main_unit", "coef"))
    p = pieces(F.col("qty"), F.col("unit"), F.col("g_min_unit"), F.col("g_main_unit"),
               F.col("g_coef"))
    outs = g.withColumn("_pieces", p).where(F.col("_pieces").isNotNull()) \
        .groupBy("good_number", month_start("bill_date").alias("month")) \
        .agg(F.sum("_pieces").alias("out_qty"))
    j = ins.join(outs, ["good_number", "month"], "full")
    j = j.select("good_number", "month",
                 F.coalesce(F.col("in_qty").cast(MEASURE), _zero_measure()).alias("in_qty"),
                 F.coalesce(F.col("out_qty").cast(MEASURE), _zero_measure()).alias("out_qty"))
    w = Window.partitionBy("good_number").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return j.withColumn("position", F.sum(F.col("in_qty") - F.col("out_qty")).over(w)
                        .cast(MEASURE))


def lines_goods_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach to each line the product version in effect on its order's bill date.

    Each product's versions are gathered into one small sorted list (bounded
    by its version count) and joined to the lines once; the version in force
    is picked with array functions, so lines are never regrouped.
    """
    t = Tables(spark, base_dir)
    lines = op.lines_of_orders(t.delivery_orders, t.delivery_lines, ["bill_date"]) \
        .select("line_id", "order_id", "cust_number", "good_number", "bill_date")
    versions = t.goods.groupBy(F.col("cust_number").alias("_c"), F.col("number").alias("_n")).agg(
        F.array_sort(F.collect_list(F.struct("updated_at", "good_id"))).alias("_v"))
    j = lines.join(versions, (F.col("cust_number") == F.col("_c"))
                   & (F.col("good_number") == F.col("_n")), "left")
    cutoff = F.col("bill_date") + F.expr("INTERVAL 1 DAY")
    in_force = F.filter("_v", lambda v: v["updated_at"] < cutoff)
    has = F.size(in_force) > 0
    good_id = F.when(F.col("_v").isNull(), F.lit(None)) \
        .when(has, F.element_at(in_force, -1)["good_id"]) \
        .otherwise(F.element_at(F.col("_v"), 1)["good_id"])
    backdated = F.when(F.col("_v").isNotNull(), ~has)
    return j.select("line_id", "order_id", good_id.cast("bigint").alias("good_id"),
                    backdated.alias("backdated"))


def price_outliers(spark: SparkSession, base_dir: str, min_lines: int = 5) -> DataFrame:
    """Regular lines whose price departs by more than half from the median price.

    The median per (product, unit) is the price at position ceil(n/2),
    found from a price histogram so hot products are reduced before sorting.
    """
    t = Tables(spark, base_dir)
    lines = op.current_order_lines(t.delivery_orders, t.delivery_lines, []) \
        .where((F.col("good_property") == "正品") & (F.col("price") > 0))
    keys = ["cust_number", "good_number", "unit"]
    med = _position_quantile(lines, keys, "price", "_n").where(F.col("_n") >= min_lines)
    j = lines.join(med.select(*[F.col(k).alias(f"_{k}") for k in keys],
                              F.col("_median").alias("median")),
                   [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    dev = F.abs(F.col("price") - F.col("median"))
    return j.where(dev * 2 > F.col("median")).select(
        "line_id", *keys, "price", F.col("median").cast(DecimalType(28, 10)).alias("median"),
        (F.col("price").cast("double") / F.col("median").cast("double")).alias("ratio"))


def map_retailer_goods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach each retailer's own product code to delivery lines.

    The cross-reference is learned from the lines themselves: per
    (retailer = the order's supermarket, owner, product) the retailer code
    used most often (ties to the smallest). Every line of that key gets it;
    lines of keys the retailer never coded get the empty string.
    """
    t = Tables(spark, base_dir)
    lines = op.lines_of_orders(t.delivery_orders, t.delivery_lines, ["supermarket_number"])
    key = ["supermarket_number", "cust_number", "good_number"]
    coded = lines.where(F.col("supermarket_good_number").isNotNull()
                        & (F.trim("supermarket_good_number") != ""))
    counts = coded.groupBy(*key, "supermarket_good_number").agg(F.count(F.lit(1)).alias("_n"))
    xref = counts.groupBy(*key).agg(
        F.min(F.struct(F.negative(F.col("_n")).alias("_m"), "supermarket_good_number"))
        .alias("_pick"))
    xref = xref.select(*[F.col(k).alias(f"_{k}") for k in key],
                       F.col("_pick.supermarket_good_number").alias("retailer_good_number"))
    j = lines.join(xref, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left")
    return j.select("line_id", "order_id", "supermarket_number", "cust_number", "good_number",
                    F.coalesce("retailer_good_number", F.lit("")).alias("retailer_good_number"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the jobs above return. Tests compare the jobs with them.

CURRENT_ORDERS_CTE = """
cur AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY bill_no ORDER BY modified_at DESC, order_id DESC) = 1
),
cgoods AS (
  SELECT * FROM goods
  QUALIFY row_number() OVER (PARTITION BY cust_number, number
                             ORDER BY updated_at DESC, good_id DESC) = 1
)"""

# Per-line measures in exact integer arithmetic: quantities are scaled to
# integers and every quotient is rounded half-even by integer division.
MEASURED_LINES_CTE = """
lg AS (
  SELECT l.*, g.min_unit, g.main_unit, g.coef, g.main_unit_weight, g.main_unit_v,
         g.stock_type, g.number IS NOT NULL AS known,
         CASE WHEN l.unit = g.min_unit THEN 'min' WHEN l.unit = g.main_unit THEN 'main' END AS kind,
         CAST(l.qty * 10000 AS HUGEINT) AS qi, CAST(g.coef * 10000 AS HUGEINT) AS ci,
         CAST(g.main_unit_weight * 1000000 AS HUGEINT) AS wi,
         CAST(g.main_unit_v * 100000000 AS HUGEINT) AS vi
  FROM src_lines l LEFT JOIN cgoods g ON l.cust_number = g.number_owner_key AND FALSE
),
fr AS (
  SELECT *, NOT known OR kind IS NULL OR coef IS NULL OR coef = 0 AS flagged,
         CASE WHEN kind = 'min' THEN qi * 10000 ELSE qi END AS cn,
         CASE WHEN kind = 'min' THEN ci ELSE 1 END AS cd,
         qi * wi AS wn, CASE WHEN kind = 'min' THEN ci * 100000 ELSE 1000000000 END AS wd,
         qi * vi AS vn, CASE WHEN kind = 'min' THEN ci * 10000 ELSE 100000000 END AS vd
  FROM lg
),
ml AS (
  SELECT *,
    round_even(CAST(qty AS DECIMAL(20,6)) * CAST(price AS DECIMAL(18,6)), 2) AS amount,
    CASE WHEN NOT flagged THEN CAST(CAST(sign(cn) * (abs(cn) // cd + CASE WHEN 2 * (abs(cn) % cd) > cd
      OR (2 * (abs(cn) % cd) = cd AND (abs(cn) // cd) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(30,0))
      * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS cases,
    CASE WHEN NOT flagged THEN CAST(CAST(sign(wn) * (abs(wn) // wd + CASE WHEN 2 * (abs(wn) % wd) > wd
      OR (2 * (abs(wn) % wd) = wd AND (abs(wn) // wd) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(30,0))
      * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS weight_t,
    CASE WHEN NOT flagged THEN CAST(CAST(sign(vn) * (abs(vn) // vd + CASE WHEN 2 * (abs(vn) % vd) > vd
      OR (2 * (abs(vn) % vd) = vd AND (abs(vn) // vd) % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(30,0))
      * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS volume_m3
  FROM fr
)""".replace("l.cust_number = g.number_owner_key AND FALSE",
             "l.cust_number = g.cust_number AND l.good_number = g.number")

PUBLISH_DELIVERY_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
src_lines AS (SELECT l.* FROM delivery_lines l JOIN delivery_orders o USING (order_id)),
{MEASURED_LINES_CTE.strip()},
t AS (
  SELECT order_id, count(*) AS line_count, sum(amount) AS amount, sum(cases) AS cases,
         sum(weight_t) AS weight_t, sum(volume_m3) AS volume_m3,
         count(*) FILTER (WHERE flagged) AS flagged_lines
  FROM ml GROUP BY order_id
)
SELECT o.order_id, o.bill_no, CAST(coalesce(t.line_count, 0) AS INTEGER) AS line_count,
       CAST(t.amount AS DECIMAL(38,2)) AS amount, CAST(t.cases AS DECIMAL(38,4)) AS cases,
       CAST(t.weight_t AS DECIMAL(38,4)) AS weight_t, CAST(t.volume_m3 AS DECIMAL(38,4)) AS volume_m3,
       CAST(coalesce(t.flagged_lines, 0) AS INTEGER) AS flagged_lines
FROM delivery_orders o LEFT JOIN t USING (order_id)
"""

AREA_DAILY_LOAD_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
src_lines AS (SELECT l.* FROM delivery_lines l JOIN cur USING (order_id)),
{MEASURED_LINES_CTE.strip()},
t AS (SELECT order_id, sum(cases) AS cases, sum(weight_t) AS w, sum(volume_m3) AS v,
             count(*) FILTER (WHERE flagged) AS fl FROM ml GROUP BY order_id)
SELECT area_number, CAST(agreed_delivery_date AS DATE) AS day, count(*) AS orders,
       CAST(coalesce(sum(cases), 0) AS DECIMAL(38,4)) AS cases,
       CAST(coalesce(sum(w), 0) AS DECIMAL(38,4)) AS weight_t,
       CAST(coalesce(sum(v), 0) AS DECIMAL(38,4)) AS volume_m3,
       CAST(coalesce(sum(fl), 0) AS BIGINT) AS flagged_lines
FROM cur LEFT JOIN t USING (order_id)
WHERE agreed_delivery_date IS NOT NULL
GROUP BY 1, 2
"""

STORE_MONTHLY_DELIVERIES_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
src_lines AS (SELECT l.* FROM delivery_lines l JOIN cur USING (order_id)),
{MEASURED_LINES_CTE.strip()},
t AS (SELECT order_id, sum(amount) AS a, sum(weight_t) AS w FROM ml GROUP BY order_id)
SELECT store_number, CAST(date_trunc('month', bill_date) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(a), 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(w), 0) AS DECIMAL(38,4)) AS weight_t
FROM cur LEFT JOIN t USING (order_id)
GROUP BY 1, 2
"""

STORAGE_TYPE_MONTHLY_LOAD_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
src_lines AS (SELECT l.*, o.bill_date FROM delivery_lines l JOIN cur o USING (order_id)),
{MEASURED_LINES_CTE.strip()}
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month,
       CASE WHEN coalesce(trim(stock_type), '') = '' THEN 'unknown' ELSE trim(stock_type) END
         AS stock_type,
       count(*) AS lines, CAST(coalesce(sum(cases), 0) AS DECIMAL(38,4)) AS cases,
       CAST(coalesce(sum(weight_t), 0) AS DECIMAL(38,4)) AS weight_t,
       CAST(coalesce(sum(volume_m3), 0) AS DECIMAL(38,4)) AS volume_m3
FROM ml GROUP BY 1, 2
"""

DAILY_CUSTOMER_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
t AS (SELECT order_id, count(*) AS lines,
             sum(round_even(CAST(qty AS DECIMAL(20,6)) * CAST(price AS DECIMAL(18,6)), 2)) AS amount
      FROM delivery_lines GROUP BY order_id)
SELECT customer_number, CAST(bill_date AS DATE) AS day, count(*) AS orders,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM cur LEFT JOIN t USING (order_id)
GROUP BY 1, 2
"""

TOP_GOODS_BY_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
p AS (
  SELECT CAST(date_trunc('month', o.bill_date) AS DATE) AS month, l.cust_number, l.good_number,
         CAST(sum(round_even(CAST(l.qty AS DECIMAL(20,6)) * CAST(l.price AS DECIMAL(18,6)), 2))
              AS DECIMAL(38,2)) AS amount
  FROM delivery_lines l JOIN cur o USING (order_id)
  WHERE l.qty IS NOT NULL AND l.price IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT month, CAST(rank AS INTEGER) AS rank, cust_number, good_number, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY amount DESC, cust_number, good_number)
    AS rank FROM p) WHERE rank <= 10
"""

URGENT_SHARE_BY_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()}
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE is_urgent) AS urgent,
       count(*) FILTER (WHERE is_urgent IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE is_urgent IS NULL) > 0 THEN
         (count(*) FILTER (WHERE is_urgent))::DOUBLE
         / (count(*) - count(*) FILTER (WHERE is_urgent IS NULL)) END AS share
FROM cur GROUP BY 1
"""

DORMANT_STORES_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
s AS (SELECT DISTINCT number AS store_number FROM base_items WHERE item_class = 'store'),
p AS (SELECT store_number, max(bill_date) AS last_bill_date, count(*) AS orders
      FROM cur GROUP BY store_number)
SELECT s.store_number, p.last_bill_date, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders
FROM s LEFT JOIN p USING (store_number)
WHERE p.last_bill_date IS NULL OR p.last_bill_date < TIMESTAMP '2024-11-01'
"""

LEAD_TIME_BY_CUSTOMER_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
x AS (SELECT customer_number,
             date_diff('day', CAST(bill_date AS DATE), CAST(agreed_delivery_date AS DATE)) AS lead
      FROM cur WHERE agreed_delivery_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_number ORDER BY lead) AS pos,
             count(*) OVER (PARTITION BY customer_number) AS n FROM x)
SELECT customer_number, count(*) AS orders, CAST(min(lead) AS INTEGER) AS min_days,
       CAST(max(lead) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS INTEGER) AS median_days,
       CAST(max(lead) AS INTEGER) AS max_days, count(*) FILTER (WHERE lead < 0) AS before_bill
FROM r GROUP BY customer_number
"""

REISSUED_BILLS_SQL = """
SELECT bill_no, CAST(count(*) AS INTEGER) AS orders,
       arg_min(order_id, (modified_at, order_id)) AS first_order_id,
       arg_max(order_id, (modified_at, order_id)) AS current_order_id,
       CAST(floor(date_diff('second', min(modified_at), max(modified_at)) / 3600) AS BIGINT)
         AS span_hours
FROM delivery_orders GROUP BY bill_no HAVING count(*) >= 2
"""

DUPLICATE_LINES_SQL = """
SELECT order_id, cust_number, good_number, unit, good_property, qty, price,
       CAST(count(*) AS INTEGER) AS copies, min(line_id) AS first_line_id
FROM delivery_lines
GROUP BY order_id, cust_number, good_number, unit, good_property, qty, price
HAVING count(*) >= 2
"""

MASTER_DATA_GAPS_SQL = """
SELECT 'orphan_line' AS kind, line_id AS ref_id, CAST(NULL AS VARCHAR) AS code
FROM delivery_lines l WHERE NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'unknown_good', line_id, good_number FROM delivery_lines l
WHERE NOT EXISTS (SELECT 1 FROM goods g WHERE g.cust_number = l.cust_number AND g.number = l.good_number)
UNION ALL
SELECT 'unknown_store', order_id, store_number FROM delivery_orders o
WHERE store_number IS NOT NULL AND store_number <> '' AND NOT EXISTS (
  SELECT 1 FROM base_items b WHERE b.item_class = 'store' AND b.number = o.store_number)
UNION ALL
SELECT 'unknown_customer', order_id, customer_number FROM delivery_orders o
WHERE NOT EXISTS (SELECT 1 FROM base_items b WHERE b.item_class = 'customer'
                  AND b.number = o.customer_number)
"""

CUSTOMER_MONTH_OVER_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
t AS (SELECT order_id,
             sum(round_even(CAST(qty AS DECIMAL(20,6)) * CAST(price AS DECIMAL(18,6)), 2)) AS amount
      FROM delivery_lines GROUP BY order_id),
m AS (SELECT customer_number, CAST(date_trunc('month', bill_date) AS DATE) AS month,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
      FROM cur LEFT JOIN t USING (order_id) GROUP BY 1, 2)
SELECT a.customer_number, a.month, a.amount, b.amount AS prev_amount,
       CAST(a.amount - b.amount AS DECIMAL(38,2)) AS change,
       CASE WHEN b.amount <> 0 THEN CAST(round_even(
         CAST((a.amount - b.amount) * 100 AS DECIMAL(38,2)) * CAST(1000000 AS DECIMAL(20,0))
         // CAST(b.amount AS DECIMAL(38,2)) / 1000000.0, 2) AS DECIMAL(38,2)) END AS change_pct
FROM m a LEFT JOIN m b ON a.customer_number = b.customer_number
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

STORE_ORDER_GAPS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
d AS (SELECT DISTINCT store_number, CAST(bill_date AS DATE) AS day FROM cur
      WHERE store_number IS NOT NULL AND store_number <> ''),
g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY store_number ORDER BY day), day) AS gap
      FROM d)
SELECT store_number, CAST(count(*) AS INTEGER) AS order_days, min(day) AS first_day,
       max(day) AS last_day, CAST(max(gap) AS INTEGER) AS max_gap_days,
       CASE WHEN count(*) > 1 THEN CAST(round_even(
         CAST(date_diff('day', min(day), max(day)) AS DECIMAL(18,0)) * CAST(1000000 AS DECIMAL(10,0))
         // (count(*) - 1) / 1000000.0, 2) AS DECIMAL(10,2)) END AS mean_gap_days
FROM g GROUP BY store_number
"""

SALES_ROLLUP_CUSTOMER_STORE_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
t AS (SELECT order_id,
             sum(round_even(CAST(qty AS DECIMAL(20,6)) * CAST(price AS DECIMAL(18,6)), 2)) AS amount
      FROM delivery_lines GROUP BY order_id),
o AS (SELECT CAST(year(bill_date) AS INTEGER) AS year, customer_number, supermarket_number,
             store_number, amount FROM cur LEFT JOIN t USING (order_id))
SELECT year, 0 AS level, NULL AS customer_number, NULL AS supermarket_number, NULL AS store_number,
       count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM o GROUP BY year
UNION ALL
SELECT year, 1, customer_number, NULL, NULL, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
FROM o GROUP BY year, customer_number
UNION ALL
SELECT year, 2, customer_number, supermarket_number, NULL, count(*),
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
FROM o GROUP BY year, customer_number, supermarket_number
UNION ALL
SELECT year, 3, customer_number, supermarket_number, store_number, count(*),
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
FROM o GROUP BY year, customer_number, supermarket_number, store_number
"""

GOODS_PAIRS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
i AS (SELECT DISTINCT l.order_id, l.cust_number, l.good_number
      FROM delivery_lines l JOIN cur USING (order_id))
SELECT a.cust_number AS cust_a, a.good_number AS good_a, b.cust_number AS cust_b,
       b.good_number AS good_b, count(*) AS orders
FROM i a JOIN i b ON a.order_id = b.order_id
 AND (a.cust_number < b.cust_number OR (a.cust_number = b.cust_number AND a.good_number < b.good_number))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 20
"""

PRICE_CHANGES_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
l AS (SELECT l.line_id, l.cust_number, l.good_number, l.unit, o.bill_date, l.price,
             lag(l.price) OVER (PARTITION BY l.cust_number, l.good_number, l.unit
                                ORDER BY o.bill_date, l.line_id) AS prev_price
      FROM delivery_lines l JOIN cur o USING (order_id)
      WHERE l.price IS NOT NULL AND l.unit IS NOT NULL AND l.good_property = '正品')
SELECT line_id, cust_number, good_number, unit, bill_date, prev_price, price FROM l
WHERE prev_price IS NOT NULL AND prev_price <> price
"""

NEW_STORES_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
o AS (SELECT * FROM cur WHERE store_number IS NOT NULL AND store_number <> ''),
f AS (SELECT store_number, arg_min(customer_number, (bill_date, order_id)) AS fc,
             CAST(date_trunc('month', min(bill_date)) AS DATE) AS fm FROM o GROUP BY 1)
SELECT customer_number, CAST(date_trunc('month', bill_date) AS DATE) AS month,
       count(DISTINCT store_number) AS active_stores,
       count(DISTINCT store_number) FILTER (
         WHERE CAST(date_trunc('month', bill_date) AS DATE) = fm AND customer_number = fc)
         AS new_stores
FROM o JOIN f USING (store_number) GROUP BY 1, 2
"""

LINES_GOODS_AS_OF_SQL = """
WITH l AS (SELECT l.line_id, l.order_id, l.cust_number, l.good_number, o.bill_date
           FROM delivery_lines l JOIN delivery_orders o USING (order_id)),
c AS (SELECT l.line_id, g.good_id, g.updated_at, g.updated_at < l.bill_date + INTERVAL 1 DAY AS ok
      FROM l JOIN goods g ON g.cust_number = l.cust_number AND g.number = l.good_number),
p AS (SELECT line_id, arg_max(good_id, (updated_at, good_id)) FILTER (WHERE ok) AS in_force,
             arg_min(good_id, (updated_at, good_id)) AS earliest FROM c GROUP BY line_id)
SELECT l.line_id, l.order_id, coalesce(p.in_force, p.earliest) AS good_id,
       CASE WHEN p.line_id IS NULL THEN NULL ELSE p.in_force IS NULL END AS backdated
FROM l LEFT JOIN p USING (line_id)
"""

GOODS_ABC_CLASSES_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
p AS (SELECT l.cust_number, l.good_number,
             CAST(sum(round_even(CAST(l.qty AS DECIMAL(20,6)) * CAST(l.price AS DECIMAL(18,6)), 2))
                  AS DECIMAL(38,2)) AS amount
      FROM delivery_lines l JOIN cur USING (order_id)
      WHERE l.qty IS NOT NULL AND l.price IS NOT NULL AND l.cust_number IS NOT NULL
        AND l.good_number IS NOT NULL
      GROUP BY 1, 2 HAVING sum(round_even(CAST(l.qty AS DECIMAL(20,6))
                               * CAST(l.price AS DECIMAL(18,6)), 2)) > 0),
r AS (SELECT *, row_number() OVER w AS rank, sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS cum,
             sum(amount) OVER (PARTITION BY cust_number) AS total
      FROM p WINDOW w AS (PARTITION BY cust_number ORDER BY amount DESC, good_number))
SELECT cust_number, good_number, amount, CAST(rank AS INTEGER) AS rank,
       CAST(round_even(CAST(cum AS DECIMAL(20,2)) * CAST(100000000 AS DECIMAL(10,0))
            // CAST(total AS DECIMAL(20,2)) / 100000000.0, 6) AS DECIMAL(38,6)) AS cum_share,
       CASE WHEN (cum - amount) * 100 < total * 80 THEN 'A'
            WHEN (cum - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc
FROM r
"""

PRICE_BELOW_MIN_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
x AS (SELECT l.line_id, l.order_id, l.cust_number, l.good_number, l.unit, g.min_unit, g.main_unit,
             g.coef, g.min_price, l.price, CAST(l.price * 10000000000 AS HUGEINT) AS pn,
             CAST(g.coef * 10000 AS HUGEINT) AS cd
      FROM delivery_lines l JOIN cgoods g ON g.cust_number = l.cust_number
        AND g.number = l.good_number
      WHERE l.price IS NOT NULL AND (l.good_property IS NULL OR l.good_property <> '赠品')),
y AS (SELECT *, CASE WHEN unit = min_unit THEN CAST(price AS DECIMAL(38,10))
             WHEN unit = main_unit AND cd <> 0 THEN CAST(CAST(
               (pn * 10000) // cd + CASE WHEN 2 * ((pn * 10000) % cd) > cd
                 OR (2 * ((pn * 10000) % cd) = cd AND ((pn * 10000) // cd) % 2 = 1) THEN 1 ELSE 0 END
               AS DECIMAL(28,0)) * CAST(0.0000000001 AS DECIMAL(11,10)) AS DECIMAL(38,10)) END
             AS unit_price FROM x)
SELECT line_id, order_id, cust_number, good_number, unit_price, min_price
FROM y WHERE min_price > 0 AND unit_price < min_price
"""

ROLLING_AREA_WEIGHT_7D_SQL = f"""
WITH d AS ({AREA_DAILY_LOAD_SQL})
SELECT area_number, day, weight_t,
       CAST(sum(weight_t) OVER (PARTITION BY area_number ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS weight_7d
FROM d
"""

PRICE_OUTLIERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE.strip()},
l AS (SELECT l.* FROM delivery_lines l JOIN cur USING (order_id)
      WHERE l.good_property = '正品' AND l.price > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY cust_number, good_number, unit ORDER BY price) AS pos,
             count(*) OVER (PARTITION BY cust_number, good_number, unit) AS n FROM l),
m AS (SELECT cust_number, good_number, unit, max(price) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
             AS median FROM r WHERE n >= 5 GROUP BY 1, 2, 3)
SELECT l.line_id, l.cust_number, l.good_number, l.unit, l.price, m.median,
       CAST(l.price AS DOUBLE) / CAST(m.median AS DOUBLE) AS ratio
FROM l JOIN m ON l.cust_number IS NOT DISTINCT FROM m.cust_number
  AND l.good_number IS NOT DISTINCT FROM m.good_number AND l.unit IS NOT DISTINCT FROM m.unit
WHERE abs(l.price - m.median) * 2 > m.median
"""
