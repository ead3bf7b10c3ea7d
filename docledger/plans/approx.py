"""Approximate and similarity jobs over delivery lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.functions.dates import month_start
from docledger.functions.decimals import MONEY, line_amount
from docledger.operators.pairs import in_blocks, pairs_within
from docledger.operators.orders import current_order_lines
from docledger.sources.tables import Tables


def _store_lines(t: Tables, cols: list[str]) -> DataFrame:
    return current_order_lines(t.delivery_orders, t.delivery_lines, ["store_number", *cols]) \
        .where(F.col("store_number").isNotNull() & (F.col("store_number") != ""))


def approx_distinct_stores_per_good(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct stores that received each product (HyperLogLog++)."""
    lines = _store_lines(Tables(spark, base_dir), [])
    return lines.groupBy("cust_number", "good_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("store_number", 0.01).alias("stores"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of line amounts per month (bounded summaries)."""
    t = Tables(spark, base_dir)
    lines = current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date"]) \
        .where(F.col("qty").isNotNull() & F.col("price").isNotNull()) \
        .select(month_start("bill_date").alias("month"),
                line_amount(F.col("qty"), F.col("price")).alias("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return lines.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "month", "n", F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"), F.col("_q")[2].cast(MONEY).alias("p99"))


def heavy_hitter_goods_daily(spark: SparkSession, base_dir: str,
                             share: float = 0.05) -> DataFrame:
    """Products making up at least ``share`` of a day's delivery lines.

    Counts per (day, product) are combined map-side, so a hot product is one
    partial count per input partition; the day totals come from the same
    aggregate through a window over the (small) per-day result.
    """
    t = Tables(spark, base_dir)
    lines = current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date"])
    per = lines.groupBy(F.to_date("bill_date").alias("day"), "cust_number", "good_number") \
        .agg(F.count(F.lit(1)).alias("lines"))
    from pyspark.sql import Window
    day_total = F.sum("lines").over(Window.partitionBy("day"))
    return per.withColumn("day_lines", day_total.cast("bigint")) \
        .where(F.col("lines") >= F.col("day_lines") * share) \
        .select("day", "cust_number", "good_number", "lines", "day_lines")


def similar_store_assortments(spark: SparkSession, base_dir: str, min_products: int = 5,
                              min_jaccard: float = 0.7, bands: int = 15,
                              rows_per_band: int = 4) -> DataFrame:
    """Pairs of stores buying nearly the same set of products.

    MinHash signatures (``bands x rows_per_band`` hashes, one aggregation per
    store) are cut into bands; stores sharing a band's hashes become
    candidates, so dissimilar stores never meet. A pair with Jaccard 0.9 is
    missed with probability about 1e-7 for the defaults. Candidates are then
    scored exactly on their product sets and kept from ``min_jaccard`` up.
    Stores with the same products count as one until then; their pairs are
    formed at the end, in blocks.
    """
    t = Tables(spark, base_dir)
    items = _store_lines(t, []).select(
        "store_number", F.concat_ws("\u0001", "cust_number", "good_number").alias("p")).distinct()
    k = bands * rows_per_band
    # The product text is hashed once per store. Each of the k MinHash
    # functions re-hashes those 64-bit values with its own seed and keeps the
    # least, over the store's product list (bounded by the product catalogue).
    sets = items.groupBy("store_number").agg(
        F.array_sort(F.collect_list("p")).alias("products")) \
        .where(F.size("products") >= min_products) \
        .withColumn("assortment", F.sha2(F.array_join("products", "\u0002"), 256))
    stores = sets.select("assortment", "store_number")
    sets = sets.groupBy("assortment").agg(F.first("products").alias("products")) \
        .withColumn("_hs", F.transform("products", lambda p: F.xxhash64(p)))
    sig = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda i: F.array_min(F.transform("_hs", lambda h: F.xxhash64(i, h))))
    sets = sets.select("assortment", "products", sig.alias("_sig"))
    buckets = sets.select("assortment", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col("_sig")[b * rows_per_band + r] for r in range(rows_per_band)])
                 .alias("bucket")) for b in range(bands)])).alias("bk")) \
        .select("assortment", "bk.band", "bk.bucket")
    a = buckets.select(F.col("assortment").alias("set_a"), "band", "bucket")
    b = buckets.select(F.col("assortment").alias("set_b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).where(F.col("set_a") < F.col("set_b")) \
        .select("set_a", "set_b").distinct()
    pa = sets.select(F.col("assortment").alias("set_a"), F.col("products").alias("_pa"))
    pb = sets.select(F.col("assortment").alias("set_b"), F.col("products").alias("_pb"))
    scored = cand.join(pa, "set_a").join(pb, "set_b")
    inter = F.size(F.array_intersect("_pa", "_pb"))
    union = F.size("_pa") + F.size("_pb") - inter
    alike = scored.select("set_a", "set_b", (inter / union).cast("double").alias("jaccard")) \
        .where(F.col("jaccard") >= min_jaccard)
    members = in_blocks(stores, "assortment", ["store_number"])
    blocks = members.select(F.col("assortment").alias("set_b"), "_blocks").distinct()
    left = alike.join(stores.select(F.col("assortment").alias("set_a"), F.col("store_number").alias("_a")), "set_a") \
        .join(blocks, "set_b") \
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    right = members.select(F.col("assortment").alias("set_b"), "_block", F.col("store_number").alias("_b"))
    different = left.join(right, ["set_b", "_block"]).select(
        F.least("_a", "_b").alias("store_a"), F.greatest("_a", "_b").alias("store_b"), "jaccard")
    same = pairs_within(stores, "assortment", ["store_number"]).select(
        F.col("a.store_number").alias("store_a"), F.col("b.store_number").alias("store_b"),
        F.lit(1.0).alias("jaccard"))
    return different.unionByName(same)
