"""Model-based jobs: storage type classifier, weekly demand forecast, voucher scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docledger.operators.measures import attach_goods, pieces
from docledger.operators.orders import current_order_lines
from docledger.operators.versions import current_goods
from docledger.session import materialized
from docledger.sources.tables import Tables

# Storage types the master data uses: ambient, chilled, frozen.
STORAGE_TYPES = ["常温", "冷藏", "冷冻"]


def stock_type_classifier(spark: SparkSession, base_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Learn storage type from product names and units; fill it in everywhere.

    Features are hashed character unigrams and bigrams of name and model
    plus the unit names; a multinomial logistic regression is trained on
    labeled rows outside the holdout (good_id divisible by ``holdout_mod``),
    whose labels the model never sees.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, NGram

    g = current_goods(Tables(spark, base_dir).goods)
    label = F.when(F.col("stock_type").isin(*STORAGE_TYPES), F.col("stock_type"))
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("model", F.lit("")))
    chars = F.filter(F.split(text, ""), lambda c: c != " ")
    units = F.array(F.concat(F.lit("main:"), F.coalesce("main_unit", F.lit(""))),
                    F.concat(F.lit("min:"), F.coalesce("min_unit", F.lit(""))),
                    F.concat(F.lit("owner:"), F.coalesce("cust_number", F.lit(""))))
    data = g.select("cust_number", "number", "good_id", label.alias("label"),
                    chars.alias("chars"), units.alias("units"))
    data = data.withColumn("holdout", F.col("label").isNotNull()
                           & (F.col("good_id") % holdout_mod == 0))
    idx = F.array_position(F.array(*[F.lit(s) for s in STORAGE_TYPES]), F.col("label")) - 1
    data = data.withColumn("y", idx.cast("double"))
    bigrams = NGram(n=2, inputCol="chars", outputCol="bigrams")
    pipe = Pipeline(stages=[
        bigrams,
        HashingTF(inputCol="bigrams", outputCol="tf_b", numFeatures=1 << 15),
        HashingTF(inputCol="chars", outputCol="tf_c", numFeatures=1 << 14),
        HashingTF(inputCol="units", outputCol="tf_u", numFeatures=1 << 10),
    ])
    from pyspark.ml.feature import VectorAssembler
    feats = Pipeline(stages=[pipe, VectorAssembler(inputCols=["tf_b", "tf_c", "tf_u"],
                                                   outputCol="raw"),
                             IDF(inputCol="raw", outputCol="features")])
    train = data.where(F.col("label").isNotNull() & ~F.col("holdout"))
    fmodel = feats.fit(train)
    lr = LogisticRegression(labelCol="y", featuresCol="features", family="multinomial",
                            regParam=0.01, maxIter=100)
    model = lr.fit(fmodel.transform(train))
    scored = model.transform(fmodel.transform(data))
    names = F.array(*[F.lit(s) for s in STORAGE_TYPES])
    pred = F.element_at(names, (F.col("prediction") + 1).cast("int"))
    return scored.select("cust_number", "number", "label", "holdout", pred.alias("predicted"))


def demand_forecast_weekly(spark: SparkSession, base_dir: str, horizon: int = 4,
                           season: int = 4) -> DataFrame:
    """Forecast delivered pieces per product for the next ``horizon`` weeks.

    Weekly pieces (case lines converted with the current pack factor) form a
    gap-free series per product up to the last week with any delivery; the
    forecast for ``h`` weeks ahead is ``max(0, level + 0.5 * trend * h)``,
    where level is the mean of the last ``season`` weeks and trend is the
    change of that mean against the ``season`` weeks before, per week.
    ``history_weeks`` is the length of the product's series.
    """
    t = Tables(spark, base_dir)
    lines = current_order_lines(t.delivery_orders, t.delivery_lines, ["bill_date"]) \
        .where(F.col("qty").isNotNull())
    g = attach_goods(lines, current_goods(t.goods), ("min_unit", "main_unit", "coef"))
    p = pieces(F.col("qty"), F.col("unit"), F.col("g_min_unit"), F.col("g_main_unit"),
               F.col("g_coef"))
    weekly = g.withColumn("_p", p).where(F.col("_p").isNotNull()).groupBy(
        "cust_number", "good_number", F.date_trunc("week", "bill_date").cast("date").alias("week")) \
        .agg(F.sum("_p").cast("double").alias("pieces"))
    last_week = weekly.agg(F.max("week")).first()[0]
    span = weekly.groupBy("cust_number", "good_number").agg(F.min("week").alias("_first")) \
        .withColumn("_last", F.lit(last_week).cast("date"))
    grid = span.select("cust_number", "good_number", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    series = grid.join(weekly, ["cust_number", "good_number", "week"], "left") \
        .withColumn("pieces", F.coalesce("pieces", F.lit(0.0)))
    w = Window.partitionBy("cust_number", "good_number").orderBy("week")
    recent = w.rowsBetween(-(season - 1), 0)
    before = w.rowsBetween(-(2 * season - 1), -season)
    s = series.withColumn("_level", F.avg("pieces").over(recent)) \
        .withColumn("_prev", F.avg("pieces").over(before)) \
        .withColumn("_trend", F.coalesce((F.col("_level") - F.col("_prev")) / season, F.lit(0.0))) \
        .withColumn("_n", F.row_number().over(w)) \
        .withColumn("_rev", F.row_number().over(w.orderBy(F.col("week").desc())))
    last = s.where(F.col("_rev") == 1)
    hz = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    fc = last.select("cust_number", "good_number", "week", "_level", "_trend",
                     F.col("_n").alias("history_weeks"), hz)
    damp = F.lit(0.5)
    value = F.greatest(F.lit(0.0), F.col("_level") + damp * F.col("_trend") * F.col("horizon"))
    return fc.select("cust_number", "good_number",
                     F.date_add("week", F.col("horizon") * 7).alias("week"),
                     F.col("horizon").cast("int"), value.alias("forecast_pieces"),
                     F.col("history_weeks").cast("int"))


def voucher_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score vouchers for unusual postings beyond the balance and account checks.

    Three signals, each robust to the heavy tails of real ledgers:
    amount (distance of log total debit from its source's median, in MADs),
    account pattern (rarity of the voucher's set of account codes) and
    posting delay (days from voucher date to receipt against the source's
    median). The score adds the three; reasons name an amount or delay more
    than 3 MADs out, and an account pattern used by fewer than 1% of vouchers
    (rarity, -log10 of its share, above 2).
    """
    from docledger.plans.ledger import journal

    lines = journal(spark, base_dir)
    heads = Tables(spark, base_dir).voucher_docs.select("voucher_id", "source").distinct()
    v = lines.groupBy("voucher_id").agg(
        F.sum("debit").cast("double").alias("_debit"),
        F.array_sort(F.collect_set("acct_number")).alias("_accts"),
        F.first("voucher_date", ignorenulls=True).alias("_date"),
        F.max("received_at").alias("_recv"), F.count(F.lit(1)).alias("entries")) \
        .join(heads, "voucher_id")
    # every signal below reads these per-voucher rows: compute them once
    v = materialized(v.select(
        "*", F.log1p(F.abs(F.coalesce("_debit", F.lit(0.0)))).alias("_amt"),
        F.date_diff(F.to_date("_recv"), F.col("_date")).cast("double").alias("_delay"),
        F.sha2(F.array_join("_accts", "|"), 256).alias("_sig")))
    stats = v.groupBy("source").agg(
        F.percentile_approx("_amt", 0.5).alias("_amt_med"),
        F.percentile_approx("_delay", 0.5).alias("_delay_med"))
    v = v.join(stats, "source")
    dev = v.withColumn("_amt_dev", F.abs(F.col("_amt") - F.col("_amt_med"))) \
        .withColumn("_delay_dev", F.abs(F.col("_delay") - F.col("_delay_med")))
    mads = dev.groupBy("source").agg(
        F.percentile_approx("_amt_dev", 0.5).alias("_amt_mad"),
        F.percentile_approx("_delay_dev", 0.5).alias("_delay_mad"))
    sig = v.groupBy("_sig").agg(F.count(F.lit(1)).alias("_sig_n"))
    total = v.count()
    d = dev.join(mads, "source").join(sig, "_sig") \
        .withColumn("_total", F.lit(total).cast("double"))
    z_amt = F.coalesce(F.col("_amt_dev") / (1.4826 * F.greatest(F.col("_amt_mad"), F.lit(1e-6))),
                       F.lit(0.0))
    z_delay = F.coalesce(F.col("_delay_dev")
                         / (1.4826 * F.greatest(F.col("_delay_mad"), F.lit(1.0))), F.lit(0.0))
    rarity = F.log10(F.col("_total") / F.col("_sig_n"))
    out = d.select("voucher_id", "source", "entries", z_amt.alias("amount_z"),
                   rarity.alias("pattern_rarity"), z_delay.alias("delay_z"))
    reasons = F.filter(F.array(
        F.when(F.col("amount_z") > 3, F.lit("amount")),
        F.when(F.col("pattern_rarity") > 2, F.lit("account_pattern")),
        F.when(F.col("delay_z") > 3, F.lit("posting_delay"))), lambda x: x.isNotNull())
    return out.withColumn("score", F.col("amount_z") + F.col("pattern_rarity") + F.col("delay_z")) \
        .withColumn("reasons", reasons)
