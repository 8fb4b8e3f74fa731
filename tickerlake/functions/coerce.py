"""Typing of vendor values: dates from text, floats to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL; every other double is kept."""
    return F.when(~F.isnan(value), value)


def to_price(value: Column) -> Column:
    """A vendor float as decimal(12,4).

    Spark casts a double through its shortest decimal form and rounds half
    away from zero, so 10.00005 becomes 10.0001. NaN and NULL give NULL; a
    price beyond the decimal range fails the job rather than being lost.
    """
    return nan_to_null(value).cast(PRICE)


def to_volume(value: Column) -> Column:
    """Shares traded, rounded half away from zero to a whole number."""
    return F.round(nan_to_null(value)).cast("bigint")


def bar_date(date_text: Column) -> Column:
    """The calendar date written in the first ten characters (YYYY-MM-DD).

    A time and UTC offset after the date are ignored, never applied, so
    '2026-07-02 00:00:00+02:00' is 2026-07-02 in any session time zone.
    Text that is not a date gives NULL.
    """
    return F.try_to_date(F.substring(date_text, 1, 10), "yyyy-MM-dd")
