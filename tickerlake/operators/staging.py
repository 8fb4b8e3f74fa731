"""Cleaning layer: the bars that analytics may use, and the ones it drops.

The cleaning filter is deliberately not the complement of the quality
rules: a negative open, a negative volume or a close outside high-low is
logged by the rules but kept here, while a zero close or a NULL high or low
is dropped here with no rule of its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.schemas import DAILY_PRICES, STOCKS


def clean_bar(as_of: _dt.date) -> Column:
    """True for a usable bar: close present and positive, high >= low, not future."""
    return (
        F.col("close").isNotNull()
        & (F.col("close") > 0)
        & (F.col("high") >= F.col("low"))
        & (F.col("price_date") <= F.lit(as_of))
    )


def stg_daily_prices(prices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Stored bars that pass the cleaning filter, eight columns unchanged."""
    return prices.where(clean_bar(as_of)).select(*DAILY_PRICES.fieldNames())


def stg_stocks(stocks: DataFrame) -> DataFrame:
    """Stock metadata passed through: no filter, trim or deduplication."""
    return stocks.select(*STOCKS.fieldNames())


# Cleaning conditions in the order they are tested, with the reason code a
# rejected bar gets for the first one it fails.
REJECT_REASONS = ["close_null", "close_not_positive", "high_below_low", "future_date"]


def staging_rejects(prices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Bars the cleaning filter drops, each with its first failing condition."""
    high, low, close = F.col("high"), F.col("low"), F.col("close")
    reason = (
        F.when(close.isNull(), F.lit(REJECT_REASONS[0]))
        .when(close <= 0, F.lit(REJECT_REASONS[1]))
        .when(high.isNull() | low.isNull() | (high < low), F.lit(REJECT_REASONS[2]))
        .when(F.col("price_date") > F.lit(as_of), F.lit(REJECT_REASONS[3]))
    )
    return (
        prices.select(*DAILY_PRICES.fieldNames(), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def bar_gaps(prices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Runs of trading days between two usable bars of a ticker that analytics bridge.

    A trading day is a date up to ``as_of`` with a stored bar of any ticker.
    ``rejected_days`` counts the missing days on which the ticker has bars, all
    of them dropped by cleaning. Numbering the days takes one task, but sees one
    row per calendar day however many bars there are.
    """
    days = (
        prices.where(F.col("price_date") <= F.lit(as_of))
        .groupBy("ticker", "price_date")
        .agg(F.max(F.coalesce(clean_bar(as_of), F.lit(False))).alias("usable"))
    )
    by_date = Window.orderBy("price_date")
    calendar = days.select("price_date").distinct().select(
        "price_date", F.row_number().over(by_date).alias("number"),
        F.lag("price_date").over(by_date).alias("day_before"), F.lead("price_date").over(by_date).alias("day_after"))
    of_ticker = Window.partitionBy("ticker").orderBy("price_date")
    usable = days.withColumn("rejected", F.count_if(~F.col("usable")).over(of_ticker)).where("usable")
    following = F.lead(F.struct("number", "day_before", "rejected")).over(of_ticker)
    return (
        usable.join(calendar, on="price_date").withColumn("next", following)
        .where(F.col("next.number") > F.col("number") + 1)
        .select("ticker", F.col("day_after").alias("first_day"), F.col("next.day_before").alias("last_day"),
                (F.col("next.number") - F.col("number") - 1).cast("bigint").alias("missing_days"),
                (F.col("next.rejected") - F.col("rejected")).alias("rejected_days"))
    )
