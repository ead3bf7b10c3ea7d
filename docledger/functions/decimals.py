"""Decimal arithmetic for money, quantities and measures.

Source columns are DECIMAL(28,10). Multiplying two of them in Spark gives
DECIMAL(38,6), which rounds the product before any half-even rounding is
applied. The functions here multiply and divide exactly and round once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
MEASURE = DecimalType(38, 4)
SOURCE = DecimalType(28, 10)
#: For numbers typed by clients, which may be longer than those of the tables.
WIDE = DecimalType(38, 11)

QTY_T = DecimalType(19, 10)
COEF_T = DecimalType(14, 10)
MEASURE_T = DecimalType(16, 10)


def narrow(col: Column, dtype: DecimalType) -> Column:
    return col.try_cast(dtype)


def half_even(col: Column, scale: int) -> Column:
    """Round half to even (banker's rounding) at ``scale`` places."""
    return F.bround(col, scale)


def line_amount(qty: Column, price: Column) -> Column:
    """qty x price, exact, then half-even to 2 places; null if either is null.

    Each operand is split into a whole and a fractional part, so that every
    partial product keeps all its digits. Only what is left behind the decimal
    point is rounded: adding a whole number doesn't change a half-even result.
    """
    fraction = DecimalType(10, 10)
    qty, price = qty.try_cast(SOURCE), price.try_cast(SOURCE)
    qty_whole, price_whole = F.floor(qty), F.floor(price)
    qty_part = (qty - qty_whole).cast(fraction)
    price_part = (price - price_whole).cast(fraction)
    mixed = qty_whole * price_part + qty_part * price_whole
    mixed_whole = F.floor(mixed)
    rest = (mixed - mixed_whole).cast(fraction) + qty_part * price_part
    return ((qty_whole * price_whole).try_cast(MONEY) + mixed_whole + half_even(rest, 2)).try_cast(MONEY)


def quotient_half_even(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, half-even to 4 places; null when the denominator is null or zero.

    Spark rounds a quotient at its last digit, which can turn a value just
    beside a tie into the tie. The remainder tells on which side it lies.
    """
    value = F.try_divide(numerator, denominator)
    half = F.abs(denominator) * F.lit("0.00005").cast(DecimalType(5, 5))
    beside = F.abs(numerator) % half
    nudge = F.lit("0.000001").cast(DecimalType(6, 6))
    outwards = (beside * 2 < half) == (value > 0)
    exact = F.when((value == F.bround(value, 5)) & (beside != 0),
                   value + F.when(outwards, nudge).otherwise(-nudge)).otherwise(value)
    return half_even(exact, 4).try_cast(MEASURE)


def price_per_piece(price: Column, pieces: Column) -> Column:
    """price / pieces, half-even to 10 places at any size; null when pieces is null or zero.

    Spark rounds this quotient half up at its tenth place, so only exact ties can
    be off. Both operands are made whole numbers, whose remainders are exact.
    """
    whole, ten_places = DecimalType(28, 0), F.lit("10000000000").cast(DecimalType(11, 0))
    price, pieces = price.cast(SOURCE), F.nullif(pieces.cast(SOURCE), F.lit(0).cast(SOURCE))
    value = F.try_divide(price, pieces)
    divisor = F.abs(pieces * ten_places).cast(whole)
    rest = F.abs(price * ten_places).cast(whole) % divisor
    tie = (rest * ten_places).cast(DecimalType(38, 0)) % divisor * 2 == divisor
    last = DecimalType(10, 10)
    odd = value % F.lit("0.0000000002").cast(last) != 0
    step = F.lit("0.0000000001").cast(last)
    even = value.try_cast(DecimalType(37, 10)) - F.when(value > 0, step).otherwise(-step)
    return F.when(tie & odd, even).otherwise(value)


def product_quotient(qty: Column, measure: Column, denominator: Column) -> Column:
    """qty x measure / denominator, half-even to 4 places, exact at any size; null without a denominator.

    Up to quantities of 10^9 and measures of 10^6 the product fits into a decimal.
    """
    return F.coalesce(quotient_half_even(narrow(qty, QTY_T) * narrow(measure, MEASURE_T), denominator),
                      _long_quotient(qty, measure, denominator))


def _long_quotient(qty: Column, measure: Column, denominator: Column) -> Column:
    """``product_quotient`` by long division over the digits of ``qty``, for products of over 38 digits.

    Null where the denominator is 10^20 or more, or the result has over 38 digits.
    """
    number = DecimalType(38, 0)

    def whole(value: Column, places: int) -> Column:
        return F.try_multiply(F.abs(value), F.lit(10**places).cast(DecimalType(places + 1, 0))).try_cast(number)

    # 10^-10 x 10^-10 / 10^-10 leaves 10 places, of which 4 are kept
    inputs = F.struct(whole(measure.cast(SOURCE), 10).alias("measure"),
                      F.nullif(F.try_multiply(whole(denominator, 10), F.lit(10**6)).try_cast(number), F.lit(0).cast(number)).alias("by"))
    digits = F.filter(F.split(whole(qty.cast(SOURCE), 10).cast("string"), ""), lambda d: d != "")
    nothing = F.struct(F.lit(0).cast(number).alias("found"), F.lit(0).cast(number).alias("rest"))

    def next_digit(given: Column):
        def divide(done: Column, digit: Column) -> Column:
            value = F.try_add(F.try_multiply(done["rest"], F.lit(10).cast(DecimalType(2, 0))),
                              F.try_multiply(given["measure"], digit.cast(DecimalType(1, 0)))).try_cast(number)
            rest = (value % given["by"]).cast(number)
            times = F.try_divide(value - rest, given["by"]).try_cast(number)
            found = F.try_add(F.try_multiply(done["found"], F.lit(10).cast(DecimalType(2, 0))), times).try_cast(number)
            return F.struct(found.alias("found"), rest.alias("rest"))
        return divide

    def rounded(given: Column) -> Column:
        def finish(done: Column) -> Column:
            beside = given["by"] - done["rest"]
            up = (done["rest"] > beside) | ((done["rest"] == beside) & (done["found"] % 2 != 0))
            return F.try_add(done["found"], F.when(up, 1).otherwise(0).cast(DecimalType(1, 0)))
        return F.aggregate(digits, nothing, next_digit(given), finish)

    size = F.get(F.transform(F.array(inputs), rounded), F.lit(0))
    sign = (F.sign(qty) * F.sign(measure) * F.sign(denominator)).cast(DecimalType(1, 0))
    return F.try_multiply(size.try_cast(DecimalType(34, 0)), sign * F.lit("0.0001").cast(DecimalType(4, 4))).try_cast(MEASURE)


def share_of(amount: Column, part: Column, whole: Column) -> Column:
    """amount x part / whole, half-even to 2 places; null beyond 10^32, or for quantities from 10^14.

    All three have 4 places at most and are taken as whole numbers, so that the
    remainder tells on which side of a tie the quotient lies.
    """
    number, ten_thousand = DecimalType(38, 0), F.lit(10000).cast(DecimalType(5, 0))
    amount = F.try_multiply(amount, ten_thousand).try_cast(number)
    part = F.try_multiply(part, ten_thousand).try_cast(DecimalType(18, 0))
    divisor = F.try_multiply(whole, ten_thousand).try_cast(DecimalType(18, 0)) * F.lit(100).cast(DecimalType(3, 0))
    rest = (amount % divisor).cast(DecimalType(20, 0)) * part
    down = (((amount - amount % divisor) / divisor).cast(number) * part).cast(number) \
        + ((rest - rest % divisor) / divisor).cast(number)
    left = (rest % divisor) * 2
    up = (left > divisor) | ((left == divisor) & (down % 2 != 0))
    cents = (down + F.when(up, 1).otherwise(0)).cast(number)
    return (cents * F.lit("0.01").cast(DecimalType(2, 2))).try_cast(MONEY)
