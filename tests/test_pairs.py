"""Pairs within groups of any size, formed in many tasks."""

from itertools import combinations

from pyspark.sql import functions as F

from docledger.operators.pairs import in_blocks, pairs_within


def test_pairs_equal_all_combinations(spark):
    groups = {1: range(40), 2: range(3), 3: [7], 4: []}
    members = spark.createDataFrame([(g, f"p{i}") for g, m in groups.items() for i in m], "g long, item string")
    found = [(r.g, r.a["item"], r.b["item"]) for r in pairs_within(members, "g", ["item"], block=6).collect()]
    want = [(g, *sorted(p)) for g, m in groups.items() for p in combinations([f"p{i}" for i in m], 2)]
    assert sorted(found) == sorted(want)


def test_a_large_group_is_cut_into_blocks(spark):
    members = spark.range(6000).select(F.lit(1).alias("g"), F.col("id").alias("item"))
    sizes = [r["count"] for r in in_blocks(members, "g", ["item"], block=500).groupBy("_block").count().collect()]
    assert len(sizes) == 12 and max(sizes) < 700
    assert pairs_within(members, "g", ["item"]).count() == 6000 * 5999 // 2
