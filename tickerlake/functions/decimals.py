"""Exact decimal measures, rounded half away from zero to four places.

Prices are decimal(12,4). Every measure is computed exactly and rounded
once, so a tie (a mean of twenty four-place values often ends in 5) goes
away from zero as it would on paper:

* means divide the exact decimal sum by the count at a scale of at least
  20 digits before the single rounding to 4 places;
* returns divide the exact change by a previous close widened to
  decimal(20,4), which keeps 25 fractional digits;
* sample standard deviations are taken over integer ticks (1 tick =
  0.0001): the variance numerator ``n*sum(t^2) - sum(t)^2`` is exact, the
  square root is estimated in double and then corrected with exact integer
  comparisons, so the result is the correctly rounded tick count.

``stddev_samp`` is not used because it works in double and misrounds ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import PRICE, RETURN_PCT, STDDEV

_INT = T.DecimalType(38, 0)
_COUNT = T.DecimalType(20, 0)
_WIDE_PRICE = T.DecimalType(20, 4)
TICKS_PER_UNIT = 10000


def price_ticks(price: Column) -> Column:
    """A decimal(12,4) price as an exact whole number of 0.0001 ticks."""
    return (price * F.lit(TICKS_PER_UNIT)).cast(_INT)


def rounded_mean(total: Column, n: Column, out: T.DecimalType = PRICE) -> Column:
    """``total / n`` rounded half away from zero to 4 places; NULL when n is 0."""
    return F.round(F.try_divide(total, n.cast(_COUNT)), 4).cast(out)


def rounded_return_pct(close: Column, prev_close: Column) -> Column:
    """Percent change from ``prev_close`` to ``close``, 4 places.

    NULL when either close is NULL or the previous close is 0.
    """
    ratio = F.try_divide(close - prev_close, prev_close.cast(_WIDE_PRICE))
    return F.round(ratio * F.lit(100), 4).cast(RETURN_PCT)


def rounded_sample_std(n: Column, tick_sum: Column, tick_square_sum: Column) -> Column:
    """Sample standard deviation (divisor n - 1) from exact tick moments.

    ``n`` counts the values, ``tick_sum`` is the sum of their ticks and
    ``tick_square_sum`` the sum of squared ticks. NULL below two values.
    The result is decimal(18,4).
    """
    n_int = n.cast(_INT)
    numerator = (n_int * tick_square_sum.cast(_INT) - tick_sum.cast(_INT) * tick_sum.cast(_INT)).cast(_INT)
    denominator = (n_int * (n_int - F.lit(1))).cast(_INT)
    # sqrt(numerator / denominator) rounded half up, as an integer estimate
    # that is off by at most one, then made exact.
    guess = F.floor(
        F.sqrt(numerator.cast("double") / denominator.cast("double")) + F.lit(0.5)
    ).cast(_INT)
    four_num = (numerator * F.lit(4)).cast(_INT)

    def odd_square_times_den(r: Column) -> Column:
        return ((r * F.lit(2) + F.lit(1)) * (r * F.lit(2) + F.lit(1))).cast(_INT) * denominator

    # r is right when (2r - 1)^2 * den <= 4 * num < (2r + 1)^2 * den; r = 0
    # (all values equal) needs only the upper bound.
    exact = (
        F.when((guess > F.lit(0)) & (odd_square_times_den(guess - F.lit(1)) > four_num), guess - F.lit(1))
        .when(odd_square_times_den(guess) <= four_num, guess + F.lit(1))
        .otherwise(guess)
    )
    return F.when(
        n >= F.lit(2),
        (exact.cast(T.DecimalType(38, 4)) / F.lit(TICKS_PER_UNIT)).cast(STDDEV),
    )
