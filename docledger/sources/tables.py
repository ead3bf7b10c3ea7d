"""Access to the ERP tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ERP_USERS = "erp_users"
BASE_ITEMS = "base_items"
ACCOUNTS = "accounts"
TEMPLATE_ENTRIES = "template_entries"
GOODS = "goods"
DELIVERY_ORDERS = "delivery_orders"
DELIVERY_LINES = "delivery_lines"
INTAKE_REQUESTS = "intake_requests"
LOOKUP_REQUESTS = "lookup_requests"
ORDER_RESPONSES = "order_responses"
VOUCHER_DOCS = "voucher_docs"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazily opened tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
