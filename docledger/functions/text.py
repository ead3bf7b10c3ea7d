"""Text cleanup expressions for wire payloads and ERP codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal as written by clients: optional sign, ASCII digits and an
# optional fraction. Full-width digits, thousands separators and exponents
# do not match.
ASCII_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_bom(col: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(col, "^﻿", "")


def trim_ws(col: Column) -> Column:
    """Trim outer white space of any kind (CR, LF, tabs, Unicode spaces).

    Spark's ``trim`` removes only the ASCII space, which leaves CRLF and
    tabs around pretty-printed payloads.
    """
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or white space only; null stays null."""
    return col.rlike(r"(?U)^\s*$")


def is_ascii_decimal(col: Column) -> Column:
    return col.rlike(ASCII_DECIMAL)


def empty_to_null(col: Column) -> Column:
    """ERP columns write unset text as ``""``; turn it into null."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def null_to_empty(col: Column) -> Column:
    """The wire format writes unset text as ``""``."""
    return F.coalesce(col, F.lit(""))
