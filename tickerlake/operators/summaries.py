"""Per-ticker summaries and load counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.coerce import bar_date
from tickerlake.functions.decimals import price_ticks, rounded_mean, rounded_return_pct, rounded_sample_std
from tickerlake.schemas import PRICE


def close_measures() -> list[Column]:
    """Row count, close extremes, exact mean and spread, date range.

    All are algebraic (count, min, max, sums), so the aggregation is
    partial on the map side and a heavy ticker costs one buffer per task.
    """
    close = F.col("close")
    ticks = price_ticks(close)
    return [
        F.count(F.lit(1)).alias("trading_days"),
        F.min(close).cast(PRICE).alias("min_close"),
        F.max(close).cast(PRICE).alias("max_close"),
        rounded_mean(F.sum(close), F.count(close)).alias("avg_close"),
        rounded_sample_std(F.count(ticks), F.sum(ticks), F.sum(ticks * ticks)).alias("std_close"),
        F.min("price_date").alias("from_date"),
        F.max("price_date").alias("to_date"),
    ]


def ticker_summary(prices: DataFrame) -> DataFrame:
    """The measures per ticker over raw, uncleaned bars."""
    return prices.groupBy("ticker").agg(*close_measures())


def mart_ticker_summary(clean_prices: DataFrame, counted_stocks: DataFrame) -> DataFrame:
    """The measures per (ticker, name, market) over the cleaned bars.

    NULL name and market form their own group. ``counted_stocks`` holds each
    distinct (ticker, name, market) with its number of ``copies``; a bar counts
    once for each. Bars are summed per ticker before they meet the stocks, so
    no copy is ever written out.
    """
    close, ticks = F.col("close"), price_ticks(F.col("close"))
    sums = clean_prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(close).alias("_n"), F.sum(close).alias("_sum"),
        F.sum(ticks).alias("_ts"), F.sum(ticks * ticks).alias("_tq"),
        F.min(close).cast(PRICE).alias("min_close"), F.max(close).cast(PRICE).alias("max_close"),
        F.min("price_date").alias("from_date"), F.max("price_date").alias("to_date"))
    k = F.coalesce("copies", F.lit(1)).cast("bigint")
    return sums.join(counted_stocks, on="ticker", how="left").select(
        "ticker", "name", "market", (F.col("_rows") * k).alias("trading_days"), "min_close", "max_close",
        rounded_mean(F.col("_sum"), F.col("_n")).alias("avg_close"),
        rounded_sample_std(F.col("_n") * k, F.col("_ts") * k, F.col("_tq") * k).alias("std_close"),
        "from_date", "to_date")


def period_bars(prices: DataFrame) -> DataFrame:
    """Weekly and monthly bars per ticker, each with its return on the period before.

    A week starts on Monday. Periods without bars have no row; the return then
    looks back to the last one that has. Of several bars on a period's first or
    last date, that with the smallest open or the largest close counts. Only the
    few rows per ticker and period reach the window.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "price_date")).alias("period_start"))
                        for p in ("week", "month")])
    rolled = prices.select("*", F.inline(periods)).groupBy("ticker", "period", "period_start").agg(
        F.min(F.struct("price_date", "open"))["open"].alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max(F.struct("price_date", "close"))["close"].alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
    before = F.lag("close").over(Window.partitionBy("ticker", "period").orderBy("period_start"))
    return rolled.withColumn("return_pct", rounded_return_pct(F.col("close"), before))


def index_beta(prices: DataFrame, index: str) -> DataFrame:
    """Per ticker, how its returns move with those of the index: beta and correlation.

    ``prices`` holds one sound bar per ticker and day. Returns run over the days
    that both have, so a day missing on one side is bridged on both. Returns
    that agree to 12 places count as equal; then there is no beta.
    """
    own = prices.where(F.col("ticker") != F.lit(index)).select("ticker", "price_date", F.col("close").cast("double").alias("close"))
    market = prices.where(F.col("ticker") == F.lit(index)).select("price_date", F.col("close").cast("double").alias("level"))
    by_date = Window.partitionBy("ticker").orderBy("price_date")
    returns = own.join(market, on="price_date").select(
        "ticker", (F.col("close") / F.lag("close").over(by_date) - 1).alias("own"),
        (F.col("level") / F.lag("level").over(by_date) - 1).alias("market"))

    def varies(column: str) -> Column:
        return F.min(F.round(column, 12)) < F.max(F.round(column, 12))

    # corr() fails on a side that never varies.
    correlation = F.try_divide(F.covar_samp("own", "market"), F.stddev_samp("own") * F.stddev_samp("market"))
    return returns.groupBy("ticker").agg(
        F.count("market").alias("n_returns"),
        F.when(varies("market"), F.try_divide(F.covar_samp("own", "market"), F.var_samp("market"))).alias("beta"),
        F.when(varies("market") & varies("own"), correlation).alias("correlation"))


def inserted_counts(batch: DataFrame, inserted: DataFrame) -> DataFrame:
    """New rows per ticker of the batch; 0 when the batch was all stored."""
    per_ticker = inserted.groupBy("ticker").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        batch.select("ticker").distinct()
        .join(per_ticker, on="ticker", how="left")
        .select("ticker", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
    )


def late_arrivals(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per tracked ticker: bars landed, bars that landed late, and the largest delay.

    A bar's first chance is the first day after its date on which the
    ticker was fetched; it is late when it first landed on a later day
    (fetches in between left it out), and its delay is the days from its
    first chance to its first landing. Bars with no fetch after their date
    are not late.

    Per ticker, the plan works on one row per bar date and one per fetch
    day (both bounded by the calendar): each grouping aggregates partially
    before its shuffle and meets the watchlist after it, and the first
    chance is a window over their union.
    """
    dated = feed.select("ticker", "fetched_at", bar_date(F.col("date_text")).alias("price_date"))
    bars = (dated.where(F.col("price_date").isNotNull()).groupBy("ticker", "price_date")
            .agg(F.to_date(F.min("fetched_at")).alias("landed_on"))
            .select("ticker", F.col("price_date").alias("day"), F.lit(1).alias("_kind"), "landed_on"))
    fetch_days = (dated.select("ticker", F.to_date("fetched_at").alias("day")).distinct()
                  .select("ticker", "day", F.lit(0).alias("_kind"), F.lit(None).cast("date").alias("landed_on")))
    # Fetch days sort before a bar of the same day, so "after" is strict.
    later = Window.partitionBy("ticker").orderBy("day", "_kind").rowsBetween(1, Window.unboundedFollowing)
    chance = F.min(F.when(F.col("_kind") == 0, F.col("day"))).over(later)
    tracked = bars.unionByName(fetch_days).join(watchlist.select("ticker"), on="ticker", how="left_semi")
    timed = (tracked.withColumn("_chance", chance).where(F.col("_kind") == 1)
             .withColumn("_delay", F.when(F.col("landed_on") > F.col("_chance"),
                                          F.datediff(F.col("landed_on"), F.col("_chance")))))
    return timed.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.col("_delay")).alias("late_bars"),
        F.max("_delay").alias("max_delay_days"),
    )


def mart_freshness(clean_prices: DataFrame, watchlist: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per tracked ticker: its last clean bar and how many days it lags ``as_of``.

    ``clean_prices`` are the bars staging keeps. A tracked ticker with no
    clean bar has NULL for both. The latest date per ticker is a partial
    aggregate, so each task sends one row per ticker.
    """
    last = clean_prices.groupBy("ticker").agg(F.max("price_date").alias("last_clean_date"))
    return (
        watchlist.select("ticker").join(last, on="ticker", how="left")
        .withColumn("days_behind", F.datediff(F.lit(as_of), F.col("last_clean_date")))
    )
