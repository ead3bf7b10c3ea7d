"""Amounts and quantities of any size keep their value."""

from decimal import ROUND_HALF_EVEN, Decimal, localcontext

from pyspark.sql import functions as F

from docledger.functions.decimals import line_amount, product_quotient
from docledger.operators.intake import RULES
from docledger.operators.measures import measure_columns
from docledger.plans import ledger
from docledger.plans.sales import price_below_min
from docledger.streaming.jobs import voucher_facts


def test_amounts_are_exact_at_any_size(spark):
    pairs = [("1000000000", "1"), ("1", "100000000"), ("-3.5", "0.01"), ("0.5", "0.01"), ("1.5", "0.01"),
             ("123456789012.3456789012", "98765.4321098765"), ("-2.0000000001", "7.125"), ("0.0000000001", "0.5")]
    found = (spark.createDataFrame(pairs, "q string, p string")
             .select("q", "p", line_amount(F.col("q").cast("decimal(28,10)"), F.col("p").cast("decimal(28,10)")).alias("a")))
    with localcontext(prec=60):
        for r in found.collect():
            assert r.a == (Decimal(r.q) * Decimal(r.p)).quantize(Decimal("0.01"), ROUND_HALF_EVEN), (r.q, r.p)


def test_quantities_are_judged_by_their_text(spark):
    rule = {code: violated for code, _, violated in RULES}["BAD_QTY"]
    made = spark.createDataFrame([(q,) for q in ("0.00000000001", "1234567890123456789", "-1", "0.0", "1")], "Qty string")
    found = made.select(F.struct("Qty").alias("el")).select(rule(F.col("el"), F.lit(True)).alias("bad")).collect()
    assert [r.bad for r in found] == [False, False, True, True, False]


def test_measures_have_no_bounds_and_round_half_to_even(spark):
    # qty, pack factor, case weight, case volume
    made = [("1000000000", "4", "2.5", "0.125"), ("1", "10000", "3", "7"), ("0.7500000001", "15", "1", "0.001"),
            ("0.75", "15", "1", "0.001"), ("-0.7500000001", "15", "1", "1"), ("-0.7499999999", "15", "1", "1"),
            ("123456789012", "24", "1234567.5", "0.5"), ("2.25", "15", "1", "0.3"), ("5", "12345678901", "8", "9")]
    columns = [F.col(c).cast("decimal(28,10)").alias(c) for c in ("q", "k", "w", "v")]
    rows = spark.createDataFrame(made, "q string, k string, w string, v string").select(*columns)
    for unit in ("min", "main"):
        found = rows.select("*", *[c.alias(n) for n, c in measure_columns(
            F.col("q"), F.lit(unit), F.lit("min"), F.lit("main"), F.col("k"), F.col("w"), F.col("v"),
            F.lit(True)).items()]).collect()
        with localcontext(prec=80):
            for r in found:
                cases = r.q / r.k if unit == "min" else r.q
                want = [x.quantize(Decimal("0.0001"), ROUND_HALF_EVEN) for x in (cases, cases * r.w / 1000, cases * r.v)]
                assert [r.cases, r.weight_t, r.volume_m3] == want and not r.flagged, (unit, r)


def test_prices_per_piece_are_exact_at_any_size(spark, sf001, tmp_path):
    # price, pack factor; the last ones are ties at the tenth place, or just beside one
    made = [("5", "10000"), ("100000000", "3"), ("100000000", "123456789012"), ("7", "3"), ("999999999999999999", "7"),
            ("-999999999999999999.9999999999", "0.0000000001"), ("5", "0"), ("5", None), ("0.0000000001", "2"),
            ("0.0000000003", "2"), ("-0.0000000003", "2"), ("-0.0000000005", "2"), ("0.0000000005", "2.0000000001")]
    cases = spark.createDataFrame([(i, p, k) for i, (p, k) in enumerate(made)], "i long, p string, k string")
    number = lambda c: F.col(c).cast("decimal(28,10)")
    own = {"cust_number": F.lit("c"), "main_unit": F.lit("case"), "min_unit": F.lit("piece")}
    good, line = (spark.read.parquet(f"{sf001}/{t}.parquet").limit(1).crossJoin(cases) for t in ("goods", "delivery_lines"))
    (good.withColumns({**own, "number": F.col("i").cast("string"), "coef": number("k"),
                       "min_price": F.lit("999999999999999999").cast("decimal(28,10)")})
     .drop("i", "p", "k").write.parquet(f"{tmp_path}/goods.parquet"))
    (line.withColumns({"cust_number": F.lit("c"), "good_number": F.col("i").cast("string"), "line_id": F.col("i"),
                       "unit": F.lit("case"), "good_property": F.lit("正品"), "price": number("p")})
     .drop("i", "p", "k").write.parquet(f"{tmp_path}/delivery_lines.parquet"))
    found = {r.line_id: r.unit_price for r in price_below_min(spark, str(tmp_path)).collect()}
    with localcontext(prec=80):
        assert found == {i: (Decimal(p) / Decimal(k)).quantize(Decimal("1e-10"), ROUND_HALF_EVEN)
                         for i, (p, k) in enumerate(made) if k and Decimal(k)}


def test_large_products_are_divided_exactly(spark):
    # the first is 50000.10005000001 and must not be rounded to 50000.10005 first
    made = [("1000000001", "0.0000500001", "1"), ("1000000000", "0.0000500001", "1000"), ("-123456789012345678.9", "7654321.7654321", "24000"),
            ("999999999999999999.9999999999", "0.0000000001", "3"), ("1000000000.5", "0.0001", "1"), ("3000000001", "0.00005", "1"),
            ("1000000001", "0.00005", "-1"), ("5000000000", "1", "0")]
    number = "decimal(28,10)"
    rows = spark.createDataFrame(made, "q string, m string, d string").select(*[F.col(c).cast(number) for c in "qmd"])
    with localcontext(prec=90):
        for r in rows.select("q", "m", "d", product_quotient(*map(F.col, "qmd")).alias("found")).collect():
            assert r.found == ((r.q * r.m / r.d).quantize(Decimal("0.0001"), ROUND_HALF_EVEN) if r.d else None), r


def test_one_large_order_is_set_aside(spark, sf001, tmp_path):
    orders, lines = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("delivery_orders", "delivery_lines"))
    kept = orders.limit(3)
    kept.write.parquet(f"{tmp_path}/delivery_orders.parquet")
    large = kept.agg(F.min("order_id")).first()[0]
    own = lines.join(kept, "order_id", "left_semi")
    price = F.when(F.col("order_id") == large, F.lit("99999999999999999")).otherwise(F.lit("2")).cast("decimal(28,10)")
    own.withColumn("price", price).withColumn("qty", F.lit(1000).cast("decimal(28,10)")).write.parquet(f"{tmp_path}/delivery_lines.parquet")
    posted = {r.order_id for r in ledger.post_sales_vouchers(spark, str(tmp_path)).collect()}
    ledger.write_sales_vouchers(spark, str(tmp_path), f"{tmp_path}/out")
    assert posted and large not in posted
    assert spark.read.json(f"{tmp_path}/out").count() == len(posted)
    assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/out/_too_large").collect()] == [large]


def test_a_long_debit_is_counted(spark):
    body = '{"Head": {}, "Entries": [{"Debit": 12345678901234567, "Credit": 0, "Currency": "RMB"}]}'
    made = spark.createDataFrame([(1, body)], "voucher_id long, body string").withColumn("received_at", F.current_timestamp())
    assert voucher_facts(made).first().debit == Decimal("12345678901234567")
