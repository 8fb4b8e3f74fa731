"""The mart layer: cleaned bars, enriched with metadata, with indicators.

Cleaning comes before the windows, so frames and returns bridge dropped
bars. Repeated stocks rows are counted on the stocks side and the count goes
along with the bars, so the bars themselves are never grouped: they are
shuffled by ticker once, for the join and the window together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.indicators import with_indicators
from tickerlake.operators.staging import stg_daily_prices, stg_stocks
from tickerlake.operators.summaries import mart_ticker_summary as _summary

MART_INDICATORS = ["ma_20d", "ma_50d", "daily_return_pct", "volatility_20d"]
# Date order, then a tie-break among the copies of a date.
MART_ORDER = ("price_date", "name", "market")
MART_KEEP = ["ticker", "name", "market", "price_date", "open", "high", "low", "close", "volume"]


def counted_stocks(stocks: DataFrame) -> DataFrame:
    """Each distinct (ticker, name, market) with the number of its ``copies``."""
    return stg_stocks(stocks).groupBy("ticker", "name", "market").agg(F.count(F.lit(1)).alias("copies"))


def mart_stock_analytics(prices: DataFrame, stocks: DataFrame, as_of: _dt.date) -> DataFrame:
    """Clean bars left-joined to stocks, with moving averages, return and volatility.

    Windows run per ticker over the joined rows, so a ticker with k stocks
    rows has k copies of each date in its frames; the copies are ordered
    by name and market (NULLs first), which makes the result repeatable.
    """
    clean = stg_daily_prices(prices, as_of)
    enriched = clean.join(counted_stocks(stocks), on="ticker", how="left")
    enriched = enriched.withColumn("copies", F.coalesce("copies", F.lit(1)))
    return with_indicators(enriched, MART_INDICATORS, MART_KEEP, MART_ORDER, copies="copies")


def mart_ticker_summary(prices: DataFrame, stocks: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per-ticker summary of the mart rows: the cleaned, enriched bars.

    The summary needs no indicator, so the bars are aggregated per ticker
    before the join.
    """
    return _summary(stg_daily_prices(prices, as_of), counted_stocks(stocks))
