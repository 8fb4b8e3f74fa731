"""Job parameters shared by the batch and streaming entry points.

Each value can be overridden per run through the Spark conf key named
beside it (for example ``--conf spark.tickerlake.asOf=2027-01-29``).
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import SparkSession

# Exchange code stamped on newly registered tickers.
MARKET = "NMX"
MARKET_CONF = "spark.tickerlake.market"

# Each vendor fetch returns this many trailing months of daily bars.
LOOKBACK_MONTHS = 6
LOOKBACK_CONF = "spark.tickerlake.lookbackMonths"

# Closing date of the current reporting period: bars dated after it are
# "future" and are left out of the cleaned layer. Today, unless the session
# or the environment names another one.
REPORT_DATE_CONF = "spark.tickerlake.asOf"
REPORT_DATE_ENV = "TICKERLAKE_AS_OF"

# Ticker whose newest-first history the per-ticker read serves by default.
HISTORY_TICKER = "QNDX.XC"
HISTORY_TICKER_CONF = "spark.tickerlake.historyTicker"

# Window lengths, in rows, of the indicators.
SHORT_WINDOW = 20
LONG_WINDOW = 50

# The market index that returns are compared with.
INDEX_TICKER = "QNDX.XC"


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def report_date(spark: SparkSession) -> _dt.date:
    named = spark.conf.get(REPORT_DATE_CONF, None) or os.environ.get(REPORT_DATE_ENV)
    return as_date(named) if named else _dt.date.today()


def lookback_months(spark: SparkSession) -> int:
    return int(spark.conf.get(LOOKBACK_CONF, str(LOOKBACK_MONTHS)))


def market(spark: SparkSession) -> str:
    return spark.conf.get(MARKET_CONF, MARKET)


def history_ticker(spark: SparkSession) -> str:
    return spark.conf.get(HISTORY_TICKER_CONF, HISTORY_TICKER)
