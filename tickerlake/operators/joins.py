"""Key joins: metadata enrichment, tracked-ticker filters, insert-if-absent.

No join here carries a broadcast hint. The dimension tables (stocks,
watchlist) grow with the number of tickers, so the planner decides from
their measured size (``spark.sql.autoBroadcastJoinThreshold``, re-checked
at run time by adaptive execution) whether to broadcast them or to
shuffle both sides by ticker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE_KEY


def enrich_prices(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Left equi-join of bars to stock metadata on the exact ticker text.

    No match keeps the bar with NULL name and market; k matching stocks
    rows give k rows. A NULL stocks ticker matches nothing.
    """
    meta = stocks.select("ticker", "name", "market")
    return prices.join(meta, on="ticker", how="left")


def tracked_prices(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Feed rows whose ticker equals a watchlist ticker exactly."""
    return feed.join(watchlist.select("ticker"), on="ticker", how="left_semi").select(*feed.columns)


def missing_tickers(watchlist: DataFrame, feed: DataFrame) -> DataFrame:
    """Watchlist tickers with no landed row at all, each once.

    The feed side is reduced to its distinct tickers with a map-side
    partial aggregate before the shuffle, so a ticker holding a large share
    of the feed costs one row per task.
    """
    landed = feed.select("ticker").distinct()
    return watchlist.select("ticker").distinct().join(landed, on="ticker", how="left_anti")


def new_rows(batch: DataFrame, stored: DataFrame, since: _dt.date | None = None,
             keys: list[str] = PRICE_KEY) -> DataFrame:
    """Batch rows whose key is not stored yet (insert-if-absent).

    Stored rows are compared on the key only, never on values; a key
    stored many times is reduced to one before the join. ``since``
    narrows the stored side to dates the batch can hold; the predicate
    reaches the Parquet scan (and partition pruning if the table is
    partitioned by date).
    """
    target = stored.select(*keys)
    if since is not None:
        target = target.where(F.col("price_date") >= F.lit(since))
    # Copies of a stored key collapse map-side before the join's shuffle,
    # and the distinct keys arrive partitioned as the join needs them.
    return batch.join(target.distinct(), on=keys, how="left_anti")


REVISED_VALUES = ["open", "high", "low", "close", "volume"]


def price_revisions(batch: DataFrame, stored: DataFrame, keys: list[str] = PRICE_KEY) -> DataFrame:
    """Stored bars for which the batch brings other values for the same key.

    Loads never update a stored bar, so a vendor correction (a re-based
    history after a split, a late revision of a provisional bar) is
    ignored; this lists each such key with the stored values and the
    landed ones (``landed_*``). Values are compared NULL-safely; a stored
    key held by k rows appears k times.
    """
    landed = batch.select(*keys, *[F.col(c).alias(f"landed_{c}") for c in REVISED_VALUES])
    differs = None
    for c in REVISED_VALUES:
        change = ~F.col(c).eqNullSafe(F.col(f"landed_{c}"))
        differs = change if differs is None else differs | change
    return (
        stored.select(*keys, *REVISED_VALUES)
        .join(landed, on=keys, how="inner")
        .where(differs)
    )


def stocks_name_drift(watchlist: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stored stocks rows of tracked tickers whose name differs from the configured one.

    A stored name is never updated, so a renamed company keeps its old
    name; ``trim_only`` marks rows that agree once surrounding spaces are
    removed. One row per differing stocks row (a ticker stored twice can
    appear twice); NULL names compare as values.
    """
    configured = watchlist.select("ticker", F.col("name").alias("configured_name"))
    stored = stocks.select("ticker", F.col("name").alias("stored_name"))
    return (
        configured.join(stored, on="ticker", how="inner")
        .where(~F.col("configured_name").eqNullSafe(F.col("stored_name")))
        .withColumn("trim_only", F.coalesce(F.trim("configured_name") == F.trim("stored_name"), F.lit(False)))
    )
