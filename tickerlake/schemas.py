"""Declared schemas of the landed feed and the stored tables.

Every read uses one of these, so a file is bound to columns by name with
fixed types and never by inference.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
RETURN_PCT = T.DecimalType(22, 4)
STDDEV = T.DecimalType(18, 4)

# One row per line of a landed per-ticker vendor file.
PRICE_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

WATCHLIST = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
])

STOCKS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DAILY_PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

QUALITY_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("issue", T.StringType()),
])

MART_STOCK_ANALYTICS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("ma_20d", PRICE),
    T.StructField("ma_50d", PRICE),
    T.StructField("daily_return_pct", RETURN_PCT),
    T.StructField("volatility_20d", STDDEV),
])

TABLE_SCHEMAS = {
    "price_feed": PRICE_FEED,
    "watchlist": WATCHLIST,
    "stocks": STOCKS,
    "daily_prices": DAILY_PRICES,
    "data_quality_log": QUALITY_LOG,
}

BAR_COLUMNS = ["ticker", "price_date", "open", "high", "low", "close", "volume"]
PRICE_KEY = ["ticker", "price_date"]

LOAD_REPORT = T.StructType([
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("landed", T.BooleanType()),
])

# A generation of the stored mart replaces a ticker's older rows from ``since``
# on (NULL: all of them). A full build has one row without a ticker.
MART_CHANGES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("since", T.DateType()),
    T.StructField("generation", T.LongType()),
])

# Data files of the source tables that a generation of the stored mart shows in full, as of a report date.
MART_SOURCES = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("generation", T.LongType()),
])

# Landed files that were not loaded, with the column each lacks or another reason.
REJECTED_FILES = T.StructType([
    T.StructField("rejected_at", T.TimestampType()),
    T.StructField("file", T.StringType()),
    T.StructField("missing_column", T.StringType()),
    T.StructField("detail", T.StringType()),
])

MART_TICKER_SUMMARY = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("trading_days", T.LongType()),
    T.StructField("min_close", PRICE),
    T.StructField("max_close", PRICE),
    T.StructField("avg_close", PRICE),
    T.StructField("std_close", STDDEV),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
])

# Source rows left out of a mart build, with the declared tests that they break.
_LEFT_OUT = [T.StructField("broken_tests", T.StringType()), T.StructField("generation", T.LongType())]
PRICES_LEFT_OUT = T.StructType(DAILY_PRICES.fields + _LEFT_OUT)
STOCKS_LEFT_OUT = T.StructType(STOCKS.fields + _LEFT_OUT)

# Months of daily_prices whose files were replaced, and the folder that holds them now.
MONTH_VERSIONS = T.StructType([
    T.StructField("price_month", T.DateType()),
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
])

# Catch-up runs: a row when one starts (bars stored by then) and one when it ends (bars it added).
REPORT_RUNS = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("finished", T.BooleanType()),
    T.StructField("bars", T.LongType()),
    T.StructField("issues", T.LongType()),
    T.StructField("mart_rows", T.LongType()),
])
