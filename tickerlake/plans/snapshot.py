"""Read-only queries over a snapshot folder of Parquet tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``price_feed``, ``watchlist``, ``stocks`` and ``daily_prices`` as
``<name>.parquet``. The report date, lookback and market come from the
session (see :mod:`tickerlake.settings`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.operators import contracts, feed, history, indicators, joins, marts, quality, staging, summaries, trades
from tickerlake.sources.tables import read_table
from tickerlake.sources.tables import scan_raw_tables as _scan_raw_tables
from tickerlake.sources.feed import scan_price_files as _scan_price_files
from tickerlake.sources.tables import table_path
from tickerlake.sources.universe import ticker_universe as _ticker_universe


log = logging.getLogger(__name__)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_prices")


def _stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stocks")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_feed")


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def _rules(spark: SparkSession) -> list[quality.Rule]:
    return quality.default_rules(settings.report_date(spark))


# Raw-layer indicators -------------------------------------------------------

def ma_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row moving average of close per ticker over every stored bar."""
    return indicators.ma_20d(_prices(spark, data_dir))


def ma_50d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-row moving average of close per ticker over every stored bar."""
    return indicators.ma_50d(_prices(spark, data_dir))


def prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous stored bar's close per ticker; NULL on a ticker's first bar."""
    return indicators.prev_close(_prices(spark, data_dir))


def daily_return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day return in percent per ticker over every stored bar."""
    return indicators.daily_return(_prices(spark, data_dir))


def volatility_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row sample standard deviation of close per ticker over every stored bar."""
    return indicators.volatility_20d(_prices(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-layer view: close with its 20- and 50-row moving averages."""
    return indicators.moving_averages(_prices(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-layer view: close, previous close and daily return."""
    return indicators.daily_returns(_prices(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-layer view: close with its 20-row rolling volatility."""
    return indicators.volatility(_prices(spark, data_dir))


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker day count, close extremes, mean, spread and date range of the raw bars."""
    return summaries.ticker_summary(_prices(spark, data_dir))


# Staging and marts ----------------------------------------------------------

def stg_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging: stored bars that pass the cleaning filter."""
    return staging.stg_daily_prices(_prices(spark, data_dir), settings.report_date(spark))


def stg_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging: stock metadata passed through as stored."""
    return staging.stg_stocks(_stocks(spark, data_dir))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that staging drops, with the first condition each one fails."""
    return staging.staging_rejects(_prices(spark, data_dir), settings.report_date(spark))


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars left-joined to stock metadata on the exact ticker."""
    return joins.enrich_prices(_prices(spark, data_dir), _stocks(spark, data_dir))


def mart_stock_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with metadata, moving averages, daily return and volatility."""
    return marts.mart_stock_analytics(_prices(spark, data_dir), _stocks(spark, data_dir),
                                      settings.report_date(spark))


def mart_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ticker, name, market) summary of the clean, enriched bars."""
    return marts.mart_ticker_summary(_prices(spark, data_dir), _stocks(spark, data_dir),
                                     settings.report_date(spark))


# Quality rules and contracts -------------------------------------------------

def _one_rule(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        rule = next(r for r in _rules(spark) if r.check_name == name)
        return quality.rule_violations(_prices(spark, data_dir), rule)
    run.__name__ = name
    run.__doc__ = f"Violations of the {name} rule over every stored bar."
    return run


null_close = _one_rule("null_close")
negative_price = _one_rule("negative_price")
negative_volume = _one_rule("negative_volume")
high_lower_than_low = _one_rule("high_lower_than_low")
future_date = _one_rule("future_date")
close_outside_high_low = _one_rule("close_outside_high_low")


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule broken by every stored bar, one row per broken rule."""
    return quality.quality_violations(_prices(spark, data_dir), _rules(spark))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue count per quality rule, passing rules included."""
    return quality.quality_summary(_prices(spark, data_dir), _rules(spark))


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total violations over all rules and whether the stored bars are clean."""
    return quality.quality_verdict(quality_summary(spark, data_dir))


def not_null_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null tests on the key and price columns of the two sources."""
    return contracts.not_null_contract(_prices(spark, data_dir), _stocks(spark, data_dir))


def unique_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stocks ticker stored more than once, with its count."""
    return contracts.unique_contract(_stocks(spark, data_dir), "ticker")


def primary_key_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (ticker, price_date) of the stored bars held by more than one row."""
    return contracts.primary_key_contract(_prices(spark, data_dir))


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five declared source tests with their failure counts."""
    return contracts.source_tests(_prices(spark, data_dir), _stocks(spark, data_dir))


# Sources and reads ------------------------------------------------------------

def scan_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the stored bars with the declared schema; stocks is scanned alike and its size logged."""
    prices, stocks = _scan_raw_tables(spark, data_dir)
    every_value = F.xxhash64(*stocks.columns)
    log.info("stocks holds %d rows", stocks.agg(F.count(every_value)).first()[0])
    return prices


def scan_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed vendor files read with the declared feed schema."""
    return _scan_price_files(spark, table_path(data_dir, "price_feed"), "parquet")


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked tickers with their configured names and the market code."""
    return _ticker_universe(_watchlist(spark, data_dir), settings.market(spark))


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticker's stored bars, newest first (the ticker comes from the session)."""
    ticker = settings.history_ticker(spark)
    return _prices(spark, data_dir).where(F.col("ticker") == F.lit(ticker)).orderBy(F.desc("price_date"))


# Feed preparation ---------------------------------------------------------------

def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars restated on the adjusted basis."""
    return feed.adjust_prices(_feed(spark, data_dir)).select(
        "source_file", "line_no", "open", "high", "low", "close", "volume")


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed columns bound to the fixed bar column names."""
    return feed.normalize_columns(_feed(spark, data_dir))


def tag_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars tagged with the ticker of their file name, seven bar columns."""
    return feed.tag_ticker(_feed(spark, data_dir))


def coerce_price_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed date text parsed into the bar's calendar date."""
    return feed.coerce_price_date(_feed(spark, data_dir)).select(
        "source_file", "line_no", "date_text", "price_date")


def coerce_price_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed float prices as exact four-place decimals, volume as a whole number."""
    return feed.coerce_price_types(_feed(spark, data_dir)).select(
        "source_file", "line_no", "open", "high", "low", "close", "adj_close", "volume")


def first_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arriving landed row of every (ticker, bar date)."""
    winners = feed.first_write_wins(feed.coerce_price_date(_feed(spark, data_dir)))
    return winners.select(
        "fetch_id", "source_file", "line_no", "ticker", "fetched_at", "date_text", "price_date",
        "open", "high", "low", "close", "adj_close", "volume")


def tracked_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars of watchlist tickers only."""
    return joins.tracked_prices(_feed(spark, data_dir), _watchlist(spark, data_dir))


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist tickers with no landed bar at all."""
    return joins.missing_tickers(_watchlist(spark, data_dir), _feed(spark, data_dir))


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars from the lookback start on, future dates included."""
    return feed.lookback_filter(_prices(spark, data_dir), settings.report_date(spark),
                                settings.lookback_months(spark))


def prepare_price_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean-typed bar per tracked ticker and day of the lookback, ready to store."""
    return feed.prepare_price_batch(_feed(spark, data_dir), _watchlist(spark, data_dir),
                                    settings.report_date(spark), settings.lookback_months(spark))


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch bars whose key is not stored yet."""
    as_of, months = settings.report_date(spark), settings.lookback_months(spark)
    batch = feed.prepare_price_batch(_feed(spark, data_dir), _watchlist(spark, data_dir), as_of, months)
    since = spark.range(1).select(feed.lookback_start(as_of, months)).first()[0]
    return joins.new_rows(batch, _prices(spark, data_dir), since=since)


def inserted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch ticker, how many bars a load would append."""
    as_of, months = settings.report_date(spark), settings.lookback_months(spark)
    batch = feed.prepare_price_batch(_feed(spark, data_dir), _watchlist(spark, data_dir), as_of, months)
    since = spark.range(1).select(feed.lookback_start(as_of, months)).first()[0]
    return summaries.inserted_counts(batch, joins.new_rows(batch, _prices(spark, data_dir), since=since))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that the landed feed (lookback batch) restates with other values."""
    as_of, months = settings.report_date(spark), settings.lookback_months(spark)
    batch = feed.prepare_price_batch(_feed(spark, data_dir), _watchlist(spark, data_dir), as_of, months)
    since = spark.range(1).select(feed.lookback_start(as_of, months)).first()[0]
    stored = _prices(spark, data_dir).where(F.col("price_date") >= F.lit(since))
    return joins.price_revisions(batch, stored)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked ticker: landed bars, bars that skipped a fetch before landing, largest delay."""
    return summaries.late_arrivals(_feed(spark, data_dir), _watchlist(spark, data_dir))


def stocks_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored names of tracked tickers that differ from the configured names."""
    return joins.stocks_name_drift(_watchlist(spark, data_dir), _stocks(spark, data_dir))


def mart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked ticker: last clean bar date and days behind the report date."""
    as_of = settings.report_date(spark)
    clean = staging.stg_daily_prices(_prices(spark, data_dir), as_of)
    return summaries.mart_freshness(clean, _watchlist(spark, data_dir), as_of)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars of every ticker, from the clean bars that break no quality rule."""
    as_of = settings.report_date(spark)
    clean = staging.stg_daily_prices(_prices(spark, data_dir), as_of)
    return summaries.period_bars(quality.sound_bars(clean, quality.default_rules(as_of)))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days that each ticker's analytics bridge, for want of a usable bar."""
    return staging.bar_gaps(_prices(spark, data_dir), settings.report_date(spark))


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta and correlation of every ticker's returns with those of the market index."""
    as_of = settings.report_date(spark)
    clean = staging.stg_daily_prices(_prices(spark, data_dir), as_of)
    return summaries.index_beta(quality.sound_bars(clean, quality.default_rules(as_of)), settings.INDEX_TICKER)


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every bar as the vendor restated it, and when it was known."""
    return history.price_versions(_feed(spark, data_dir))


def rebase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked tickers' stored bars, each history on the price basis of its newest fetch."""
    watchlist = _watchlist(spark, data_dir)
    return history.rebase_history(joins.tracked_prices(_prices(spark, data_dir), watchlist),
                                  joins.tracked_prices(_feed(spark, data_dir), watchlist))


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades of holding each ticker while its 20-day average is above its 50-day average."""
    as_of = settings.report_date(spark)
    clean = staging.stg_daily_prices(_prices(spark, data_dir), as_of)
    return trades.crossover_trades(quality.sound_bars(clean, quality.default_rules(as_of)))
