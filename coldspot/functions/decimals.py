"""Exact rounding of decimal means."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, try_divide, when

from coldspot.tables import MEASURE

_HUNDREDTH = Decimal("0.01")
_TOTAL = "decimal(38,6)"


def divide_half_even(total: Column, divisor: Column) -> Column:
    """Divide a decimal by an integer with exact half-even rounding to 0.01. Return null if the divisor is zero.

    Division itself rounds, which can turn a near tie into a tie. The quotient is therefore only used to find the
    two candidate results, and the rounding direction comes from comparing ``total`` with ``midpoint * divisor``.
    """
    lower = floor(try_divide(total.cast("double") * 100, divisor))
    midpoint = (lower * 2 + 1).cast("decimal(16,0)") * lit(_HUNDREDTH / 2)
    exact_total = total.cast(_TOTAL)
    tie_total = (midpoint * divisor.cast("decimal(19,0)")).cast(_TOTAL)
    rounds_up = when(exact_total == tie_total, lower % 2 != 0).otherwise(
        (exact_total > tie_total) == (divisor > 0)
    )
    return ((lower + rounds_up.cast("int")) * lit(_HUNDREDTH)).cast("decimal(18,2)")


def round_to_integer(value: Column | str) -> Column:
    """Round half away from zero; a plain cast would truncate."""
    return F.round(value, 0).cast("bigint")


def weekly_mean(total: Column, day_count: Column, data_type: str = MEASURE) -> Column:
    """Return the mean of up to seven decimals from their sum and count, rounded half away from zero to six places.

    The narrow casts give the quotient a scale of 8, enough to avoid false ties when dividing by up to seven.
    """
    return F.round(
        total.cast("decimal(20,6)") / day_count.cast("decimal(1,0)"), 6
    ).cast(data_type)
