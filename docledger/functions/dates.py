"""Date parsing for the two wire date formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_DATE_FORMAT = "yyyy/M/d"      # delivery orders, unpadded
VOUCHER_DATE_FORMAT = "yyyy-MM-dd"  # vouchers


def try_date(col: Column, fmt: str) -> Column:
    """Parse text with ``fmt``; null when blank or invalid (never fails)."""
    return F.try_to_date(col, fmt)


def parse_order_date(col: Column) -> Column:
    """Order dates are written ``yyyy/M/d``; some senders use ``yyyy-MM-dd``."""
    return F.coalesce(try_date(col, ORDER_DATE_FORMAT), try_date(col, VOUCHER_DATE_FORMAT))


def parse_voucher_date(col: Column) -> Column:
    return try_date(col, VOUCHER_DATE_FORMAT)


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(col), "month")
