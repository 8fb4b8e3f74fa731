"""Loading landed bars into the stored tables, safe to repeat or resume.

A load never updates a stored row: it registers tracked tickers that are
not stored yet, then appends the batch bars whose (ticker, price_date) is
not stored yet. Both appends are insert-if-absent anti-joins against the
table as it is when the load starts, so

* running a finished load again appends nothing, and
* a load that stopped part way (after some appends committed) ends, when
  run again, exactly as one uninterrupted load would: the keys already
  stored are skipped and the rest are appended.

The rows to append are checkpointed to the shared folder before they are
written. Without that cut, the anti-join would be evaluated again after
the append (by the count, or by a retried task) and see its own rows.
"""

from __future__ import annotations

import datetime as _dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import feed as feed_ops
from tickerlake.operators.joins import missing_tickers, new_rows
from tickerlake.operators.summaries import inserted_counts
from tickerlake.schemas import BAR_COLUMNS, DAILY_PRICES, STOCKS
from tickerlake.session import shared_dir
from tickerlake.sinks.warehouse import Warehouse, load_time
from tickerlake.sources.universe import ticker_universe
from tickerlake.sources.vendor_files import as_feed, read_vendor_files

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """What one load did: rows appended per watchlist ticker, and the
    tracked tickers the vendor returned nothing for."""

    inserted: DataFrame
    missing: DataFrame
    new_stocks: DataFrame
    new_prices: DataFrame


def _frozen(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows computed once and stored in the shared folder."""
    shared_dir(spark)
    return rows.checkpoint(eager=True)


def unseen_stocks(universe: DataFrame, stocks: DataFrame, created_at: _dt.datetime) -> DataFrame:
    """Universe rows whose ticker equals no stored (non-NULL) ticker exactly."""
    stored = stocks.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    return (
        universe.join(stored, on="ticker", how="left_anti")
        .select("ticker", "name", "market", F.lit(created_at).cast("timestamp").alias("created_at"))
    )


def insert_stocks(spark: SparkSession, house: Warehouse, watchlist: DataFrame, market: str,
                  created_at: _dt.datetime | None = None) -> DataFrame:
    """Register tracked tickers that are not stored; stored rows never change.

    Returns the appended rows (ticker, name, market, created_at).
    """
    stamp = created_at or load_time()
    fresh = _frozen(spark, unseen_stocks(ticker_universe(watchlist, market),
                                         house.read(spark, "stocks"), stamp))
    house.append(fresh, "stocks")
    return fresh.select(*STOCKS.fieldNames())


def insert_prices(spark: SparkSession, house: Warehouse, batch: DataFrame,
                  since: _dt.date | None, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Append batch bars whose key is not stored, stamped with one load time.

    ``since`` is the earliest date the batch can hold (None when unknown);
    it narrows the stored side of the anti-join to those dates. Returns
    the appended rows. An empty batch appends nothing.
    """
    stamp = ingested_at or load_time()
    fresh = new_rows(batch.select(*BAR_COLUMNS), house.read_prices_since(spark, since), since=since)
    fresh = _frozen(spark, fresh.withColumn("ingested_at", F.lit(stamp).cast("timestamp")))
    house.append(fresh, "daily_prices")
    return fresh.select(*DAILY_PRICES.fieldNames())


def lookback_start_date(spark: SparkSession, as_of: _dt.date, months: int) -> _dt.date:
    """The first bar date a load of the trailing ``months`` takes."""
    return spark.range(1).select(feed_ops.lookback_start(as_of, months)).first()[0]


def load_prices(spark: SparkSession, house: Warehouse, feed: DataFrame, watchlist: DataFrame,
                as_of: _dt.date | None, months: int, market: str, landed: DataFrame | None = None) -> LoadReport:
    """Register tickers, then append the new bars of the landed feed.

    ``as_of=None`` loads every landed date (a backfill); otherwise only
    bars from ``as_of`` minus ``months`` onwards. ``landed`` holds each ticker
    of the feed, where the caller knows them without reading it.
    """
    stamp = load_time()
    new_stocks = insert_stocks(spark, house, watchlist, market, stamp)
    batch = feed_ops.prepare_price_batch(feed, watchlist, as_of, months)
    since = lookback_start_date(spark, as_of, months) if as_of is not None else None
    new_prices = insert_prices(spark, house, batch, since, stamp)
    per_ticker = inserted_counts(watchlist.select("ticker"), new_prices)
    missing = _frozen(spark, missing_tickers(watchlist, feed if landed is None else landed))
    report_load(house, per_ticker, missing, stamp)
    return LoadReport(per_ticker, missing, new_stocks, new_prices)


def report_load(house: Warehouse, per_ticker: DataFrame, missing: DataFrame, loaded_at: _dt.datetime) -> None:
    """Append one row per tracked ticker to ``load_report``: bars added, and whether the vendor sent any."""
    absent = missing.select("ticker", F.lit(False).alias("landed"))
    house.append(per_ticker.join(absent, on="ticker", how="left").select(
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"), "ticker", "inserted",
        F.coalesce("landed", F.lit(True)).alias("landed")), "load_report")
    total = missing.count()
    if total:
        log.warning("no landed bars for %d tracked tickers; load_report names them, the load goes on", total)


def set_aside(spark: SparkSession, house: Warehouse, damaged: DataFrame) -> DataFrame:
    """List unusable files (file, missing_column, detail) in ``rejected_files``, each reason once."""
    damaged = _frozen(spark, damaged.select("file", "missing_column", "detail"))
    if not damaged.isEmpty():
        listed = house.read(spark, "rejected_files").select("file", "detail")
        house.append(damaged.join(listed, on=["file", "detail"], how="left_anti")
                     .withColumn("rejected_at", F.lit(load_time()).cast("timestamp")), "rejected_files")
        log.warning("some landed files lack columns; rejected_files names them, the load goes on")
    return damaged


def load_vendor_files(spark: SparkSession, house: Warehouse, folder: str, watchlist: DataFrame,
                      as_of: _dt.date | None, months: int, market: str,
                      arrivals: DataFrame | None = None) -> LoadReport:
    """Load the vendor's own files, whatever their header layout (see :mod:`tickerlake.sources.vendor_files`).

    Files are parsed once. Nothing is stored from an unusable one. What each
    file holds, one row per ticker, is listed in one pass over the bars; it tells
    the unusable files and the tickers that landed.
    """
    parsed = _frozen(spark, read_vendor_files(spark, folder))
    contents = _frozen(spark, parsed.select("file", "ticker", "missing_column", "detail").distinct())
    usable = F.col("detail").isNull()
    set_aside(spark, house, contents.where(~usable))
    feed = as_feed(parsed.where(usable), arrivals)
    return load_prices(spark, house, feed, watchlist, as_of, months, market, contents.where(usable))


def run_ingestion(spark: SparkSession, house: Warehouse, feed: DataFrame, watchlist: DataFrame,
                  as_of: _dt.date, months: int, market: str) -> DataFrame:
    """The daily load: the trailing ``months`` of bars; returns (ticker, inserted)."""
    return load_prices(spark, house, feed, watchlist, as_of, months, market).inserted


def backfill_prices(spark: SparkSession, house: Warehouse, feed: DataFrame, watchlist: DataFrame,
                    market: str) -> DataFrame:
    """Load every landed bar whatever its date; returns (ticker, inserted)."""
    return load_prices(spark, house, feed, watchlist, None, 0, market).inserted
