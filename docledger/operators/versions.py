"""Pick the current version of keyed rows.

Several tables keep history in place: a re-issued order repeats its bill
number with a later ``modified_at``, a product master row is re-sent with a
later ``updated_at``, coded references appear twice. "Current" is always the
latest timestamp per key, ties going to the larger id.

``row_number() = 1`` over a key window lets Catalyst insert a partial
window-group-limit before the shuffle, so only one candidate per key and
input partition crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEY = ["bill_no"]
GOODS_KEY = ["cust_number", "number"]
BASE_ITEM_KEY = ["item_class", "number"]


def latest_per_key(df: DataFrame, keys: list[str], newest_first: list[str]) -> DataFrame:
    """One row per key: the greatest by ``newest_first`` (descending, nulls last)."""
    order = [F.col(c).desc_nulls_last() for c in newest_first]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)) \
        .where(F.col("_version_rank") == 1).drop("_version_rank")


def current_orders(orders: DataFrame) -> DataFrame:
    """Current delivery order per bill number (latest modified_at, then order_id)."""
    return latest_per_key(orders, ORDER_KEY, ["modified_at", "order_id"])


def current_goods(goods: DataFrame) -> DataFrame:
    """Current product master row per (owner, product number)."""
    return latest_per_key(goods, GOODS_KEY, ["updated_at", "good_id"])


def current_base_items(items: DataFrame) -> DataFrame:
    """Current coded reference per (class, code)."""
    return latest_per_key(items, BASE_ITEM_KEY, ["updated_at", "item_id"])
