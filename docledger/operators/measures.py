"""Line amounts, unit conversion, weight and volume of delivery lines.

A product has a case unit (``main_unit``) and a piece unit (``min_unit``);
``coef`` pieces make a case, and a case weighs ``main_unit_weight`` kg and
takes ``main_unit_v`` m3. A line is priced per its ``unit``:

* amount  = qty x price, half-even to 2 places;
* cases   = qty / coef for the piece unit, qty for the case unit;
* weight  = cases x case weight / 1000 (tonnes), volume = cases x case volume,
  both half-even to 4 places computed from the unrounded cases.

A line whose unit is neither, whose pack factor is null or zero, or whose
product is unknown is flagged and has no cases, weight or volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docledger.functions.decimals import (COEF_T, MEASURE, QTY_T, SOURCE, line_amount, narrow,
                                          product_quotient, quotient_half_even)


def unit_kind(unit: Column, min_unit: Column, main_unit: Column) -> Column:
    """'min', 'main' or null (unknown unit); exact text comparison."""
    return F.when(unit == min_unit, F.lit("min")).when(unit == main_unit, F.lit("main"))


def measure_columns(qty: Column, unit: Column, min_unit: Column, main_unit: Column,
                    coef: Column, case_weight: Column, case_volume: Column,
                    known: Column) -> dict[str, Column]:
    """Expressions for cases, weight_t, volume_m3 and flagged of one line."""
    kind = unit_kind(unit, min_unit, main_unit)
    flagged = (~F.coalesce(known, F.lit(False))) | kind.isNull() | coef.isNull() | (coef == 0)
    flagged = F.coalesce(flagged, F.lit(True))
    qty, coef = qty.try_cast(SOURCE), coef.try_cast(SOURCE)
    per_case = F.when(kind == "min", coef).otherwise(F.lit(1).cast(SOURCE))
    cases = quotient_half_even(qty, per_case)
    weight = product_quotient(qty, case_weight.try_cast(SOURCE), per_case * F.lit(1000).cast(DecimalType(4, 0)))
    volume = product_quotient(qty, case_volume.try_cast(SOURCE), per_case)
    none = F.lit(None).cast(MEASURE)
    return {
        "cases": F.when(flagged, none).otherwise(cases),
        "weight_t": F.when(flagged, none).otherwise(weight),
        "volume_m3": F.when(flagged, none).otherwise(volume),
        "flagged": flagged,
    }


def attach_goods(lines: DataFrame, goods_current: DataFrame,
                 columns: tuple[str, ...] = ("min_unit", "main_unit", "coef",
                                             "main_unit_weight", "main_unit_v")) -> DataFrame:
    """Left-join each line to the current product row of (cust_number, good_number).

    Adds the requested product columns prefixed ``g_`` and ``g_known``.
    The product side has one row per key, so the hot products of a skewed
    line table only repeat a single row; adaptive execution splits the hot
    partition of a sort-merge join, or broadcasts the product side when its
    measured size is small.
    """
    g = goods_current.select(
        F.col("cust_number").alias("_g_cust"), F.col("number").alias("_g_num"),
        *[F.col(c).alias(f"g_{c}") for c in columns], F.lit(True).alias("g_known"))
    joined = lines.join(g, (F.col("cust_number") == F.col("_g_cust"))
                        & (F.col("good_number") == F.col("_g_num")), "left")
    return joined.drop("_g_cust", "_g_num") \
        .withColumn("g_known", F.coalesce(F.col("g_known"), F.lit(False)))


def measure_lines(lines_with_goods: DataFrame) -> DataFrame:
    """Add amount, cases, weight_t, volume_m3 and flagged to goods-attached lines."""
    m = measure_columns(F.col("qty"), F.col("unit"), F.col("g_min_unit"), F.col("g_main_unit"),
                        F.col("g_coef"), F.col("g_main_unit_weight"), F.col("g_main_unit_v"),
                        F.col("g_known"))
    out = lines_with_goods.withColumn("amount", line_amount(F.col("qty"), F.col("price")))
    for name, col in m.items():
        out = out.withColumn(name, col)
    return out


def pieces(qty: Column, unit: Column, min_unit: Column, main_unit: Column, coef: Column) -> Column:
    """Quantity in pieces: qty for the piece unit, qty x coef for the case unit.

    Null for other units or when the pack factor is null or zero.
    """
    kind = unit_kind(unit, min_unit, main_unit)
    coef_ok = coef.isNotNull() & (coef != 0)
    return F.when(coef_ok & (kind == "min"), qty) \
        .when(coef_ok & (kind == "main"), F.coalesce(
            narrow(qty, QTY_T) * narrow(coef, COEF_T),
            F.try_multiply(qty, coef).try_cast(DecimalType(38, 20))))
