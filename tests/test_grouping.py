"""Products under several codes, and orders on vehicles."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from docledger.operators import vehicles
from docledger.operators.grouping import connected_items
from docledger.plans.sales import plan_vehicle_loads, publish_delivery_orders


def first_of_groups(members):
    """Each item's smallest connected item, by merging sets key by key."""
    group = {item: {item} for item, _ in members}
    holders = defaultdict(set)
    for item, key in members:
        holders[key].add(item)
    for items in holders.values():
        merged = set().union(*(group[i] for i in items))
        for i in merged:
            group[i] = merged
    return {item: min(items) for item, items in group.items()}


def test_long_chains_and_common_keys(spark):
    draw = random.Random(2)
    numbers = draw.sample(range(1000), 300)
    members = [(i, f"chain {k}") for k, pair in enumerate(zip(numbers, numbers[1:150])) for i in pair]
    members += [(i, "common") for i in numbers[200:290]] + [(numbers[210], "x"), (numbers[0], "x"), (numbers[299], "alone")]
    found = {r.item: r.first for r in connected_items(spark.createDataFrame(members * 2, "item int, key string")).collect()}
    assert found == {i: f for i, f in first_of_groups(members).items() if i != numbers[299]}


@pytest.mark.parametrize("block", [3, 20_000])
def test_no_two_vehicles_could_be_one(spark, sf001, monkeypatch, block):
    monkeypatch.setattr(vehicles, "BLOCK", block)
    rows = plan_vehicle_loads(spark, sf001, 2, 5).collect()
    totals = {r.order_id: r for r in publish_delivery_orders(spark, sf001).collect()}
    tours = defaultdict(lambda: defaultdict(list))
    for r in rows:
        assert (r.weight_t, r.volume_m3) == tuple(max(x or 0, 0) for x in (totals[r.order_id].weight_t, totals[r.order_id].volume_m3))
        tours[r.area_number, r.day][r.vehicle_no].append((r.weight_t, r.volume_m3))
    fits = lambda loads: sum(w for w, _ in loads) <= 2 and sum(v for _, v in loads) <= 5
    for tour in tours.values():
        assert sorted(tour) == list(range(1, len(tour) + 1))
        assert all(fits(loads) or len(loads) == 1 for loads in tour.values())
        assert not any(fits(a + b) for a, b in combinations(tour.values(), 2))
    assert any(len(tour) > 2 for tour in tours.values())
    assert sorted(rows) == sorted(plan_vehicle_loads(spark, sf001, 2, 5).collect())
    current = spark.read.parquet(f"{sf001}/delivery_orders.parquet").where(F.col("agreed_delivery_date").isNotNull())
    assert {r.order_id for r in rows} <= {r.order_id for r in current.select("order_id").collect()} and len(rows) == len({r.order_id for r in rows})
