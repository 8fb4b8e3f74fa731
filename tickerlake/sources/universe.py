"""The tracked tickers with their configured names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ticker_universe(watchlist: DataFrame, market: str) -> DataFrame:
    """One row per watchlist row with the constant market code."""
    return watchlist.select("ticker", "name", F.lit(market).alias("market"))
