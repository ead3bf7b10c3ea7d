"""Orders on vehicles that have a weight and a volume limit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Orders that a task loads at once, about: many small groups, or a part of a large one.
BLOCK = 20_000


def first_fit(weights: np.ndarray, volumes: np.ndarray, most_weight: int, most_volume: int) -> np.ndarray:
    """The vehicle of each load, from 0: the first that has room for it, else a new one.

    A vehicle is opened only for a load that no earlier one can take, and loads
    only grow. So no two vehicles' loads would ever fit on one.
    """
    weight, volume = np.zeros(len(weights), dtype=np.int64), np.zeros(len(weights), dtype=np.int64)
    vehicle, used = np.empty(len(weights), dtype=np.int64), 0
    for i, (w, v) in enumerate(zip(weights.tolist(), volumes.tolist())):
        room = (weight[:used] <= most_weight - w) & (volume[:used] <= most_volume - v)
        k = int(room.argmax()) if room.any() else used
        used = max(used, k + 1)
        weight[k] += w
        volume[k] += v
        vehicle[i] = k
    return vehicle


def load_vehicles(orders: DataFrame, group: list[str], most_weight: int, most_volume: int) -> DataFrame:
    """Put the orders of each group on vehicles; adds ``vehicle_no``, from 1 in each group.

    ``orders`` has ``order_id`` and the whole numbers ``load_weight`` and
    ``load_volume``. One above a limit travels alone. Large groups are loaded
    block by block; then whole vehicles are combined in the same way, so that no
    two of a group could be one. Heavy loads go first and ties by id, which
    makes a rerun give the same result.
    """
    def pack(loads: pd.DataFrame, groups: list[str], key: str) -> pd.DataFrame:
        size = -np.maximum(loads["load_weight"] / most_weight, loads["load_volume"] / most_volume)
        loads = loads.assign(size=size).sort_values([*groups, "size", key], ignore_index=True)
        starts = np.flatnonzero((loads[groups] != loads[groups].shift()).any(axis=1))[1:]
        parts = zip(np.split(loads["load_weight"].to_numpy(), starts), np.split(loads["load_volume"].to_numpy(), starts))
        found = [first_fit(w, v, most_weight, most_volume) + 1 for w, v in parts]
        return loads.drop(columns="size").assign(vehicle_no=np.concatenate(found))

    def load(orders: pd.DataFrame) -> pd.DataFrame:
        return pack(orders.drop(columns="bucket"), ["tour", "block"], "order_id")

    def combine(vehicles: pd.DataFrame) -> pd.DataFrame:
        return pack(vehicles.assign(key=vehicles["block"] * 2**32 + vehicles["vehicle"]), ["tour"], "key").drop(columns="key")

    tours = F.struct(*group)
    sizes = orders.groupBy(tours.alias("_tour")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    loads = (orders.select(tours.alias("_tour"), "order_id", "load_weight", "load_volume").join(sizes, "_tour")
             .select(F.to_json("_tour").alias("tour"), F.pmod(F.xxhash64("order_id"), "blocks").alias("block"), "blocks",
                     "order_id", "load_weight", "load_volume")
             .withColumn("bucket", F.pmod(F.xxhash64("tour", "block"), F.lit(orders.count() // BLOCK + 1))))
    whole = "tour string, block long, {}, load_weight long, load_volume long, vehicle_no int"
    loaded = loads.groupBy("bucket").applyInPandas(load, whole.format("blocks long, order_id long"))
    large = loaded.where("blocks > 1").withColumnRenamed("vehicle_no", "vehicle")
    vehicles = large.groupBy("tour", "block", "vehicle").agg(
        F.sum("load_weight").alias("load_weight"), F.sum("load_volume").alias("load_volume"))
    combined = vehicles.groupBy("tour").applyInPandas(combine, whole.format("vehicle long"))
    numbers = (loaded.where("blocks = 1").select("order_id", "vehicle_no")
               .unionByName(large.join(combined.select("tour", "block", "vehicle", "vehicle_no"), ["tour", "block", "vehicle"])
                            .select("order_id", "vehicle_no")))
    return orders.join(numbers, "order_id")
