"""Exact sums and ratios.

``avg`` and ``/`` round to their own scale before a report rounds again. For large groups, this double
rounding can push a value just below the midpoint over it. The ratios here are rounded only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    exp,
    format_number,
    greatest,
    least,
    lit,
    try_divide,
    try_mod,
    when,
)

TOTAL_MONEY = "decimal(20,4)"
_WIDE_INTEGER = "decimal(32,0)"


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts; null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum monetary amounts; 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL_MONEY)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def clip_probability(probability: Column) -> Column:
    """Round a predicted probability to six decimal places and clip it to the open interval (0, 1)."""
    return clamp(F.round(probability, 6), 1e-6, 1 - 1e-6)


def rounded_ratio(
    numerator: Column, count: Column, precision: int, scale: int
) -> Column:
    """Return ``numerator / count`` as a decimal, rounded half away from zero; null on overflow or if ``count`` is 0.

    The numerator must have at most ``scale`` decimal places.
    """
    scaled_numerator = (numerator * 10**scale).try_cast(_WIDE_INTEGER)
    biased_numerator = scaled_numerator * 2 + when(
        scaled_numerator < 0, -count
    ).otherwise(count)
    quotient = try_divide(
        biased_numerator - try_mod(biased_numerator, count * 2), count * 2
    )
    return (quotient / 10**scale).try_cast(f"decimal({precision},{scale})")


def count_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded to two decimal places."""
    return rounded_ratio(numerator, denominator, 4, 2)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two counts as an integer percentage such as ``1,250%``, rounding half to even.

    Returns ``0%`` if ``denominator`` is 0 or null.
    """
    percent = bround(
        try_divide((numerator * 100).cast("decimal(19,0)"), denominator), 0
    )
    return concat(format_number(coalesce_zero(percent), 0), lit("%"))
