"""From landed vendor bars to a typed batch of bars ready to store.

The steps are row-wise except the first-arrival choice, which is a
grouped minimum: a map-side partial aggregate followed by one shuffle by
(ticker, price_date), so a ticker that holds a large share of the feed
(an index polled many times a day) is reduced before it is shuffled.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.coerce import bar_date, nan_to_null, to_price, to_volume
from tickerlake.schemas import BAR_COLUMNS, PRICE_FEED

# Order that decides which landed row of a key arrived first.
ARRIVAL_ORDER = ["fetched_at", "source_file", "line_no"]
FEED_PRICES = ["open", "high", "low", "close"]


def lookback_start(as_of: Column | _dt.date, months: int) -> Column:
    """Same day ``months`` earlier, moved back to month end if it does not exist."""
    return F.add_months(F.lit(as_of) if not isinstance(as_of, Column) else as_of, -months)


def lookback_filter(prices: DataFrame, as_of: _dt.date, months: int,
                    date_column: str = "price_date") -> DataFrame:
    """Rows dated on or after the lookback start; later dates are kept too."""
    return prices.where(F.col(date_column) >= lookback_start(as_of, months))


def _is_number(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def adjust_prices(feed: DataFrame) -> DataFrame:
    """Restate a bar on the adjusted basis when it carries an adjusted close.

    With adj_close and close both numbers and close not 0, open, high and
    low are scaled by adj_close / close and close becomes adj_close.
    Otherwise prices are kept, NaN included. Volume is never changed.
    """
    adjustable = _is_number(F.col("adj_close")) & _is_number(F.col("close")) & (F.col("close") != 0)
    factor = F.col("adj_close") / F.col("close")
    restated = {
        c: F.when(adjustable, F.col(c) * factor).otherwise(F.col(c)) for c in ("open", "high", "low")
    }
    restated["close"] = F.when(adjustable, F.col("adj_close")).otherwise(F.col("close"))
    return feed.withColumns(restated)


def coerce_price_date(feed: DataFrame) -> DataFrame:
    """Adds ``price_date``: the calendar date written at the start of date_text."""
    return feed.withColumn("price_date", bar_date(F.col("date_text")))


def coerce_price_types(feed: DataFrame, prices: list[str] = FEED_PRICES + ["adj_close"]) -> DataFrame:
    """Prices to decimal(12,4), volume to a whole bigint; NaN becomes NULL."""
    present = [c for c in prices if c in feed.columns]
    return feed.withColumns({**{c: to_price(F.col(c)) for c in present},
                             "volume": to_volume(F.col("volume"))})


def tag_ticker(feed: DataFrame) -> DataFrame:
    """Ticker from the landed file's name, then the seven bar columns in order.

    The ticker is the last path segment of source_file without a final
    ``.csv``, case kept.
    """
    name = F.element_at(F.split(F.col("source_file"), "/"), -1)
    ticker = F.regexp_replace(name, r"\.csv$", "")
    return feed.select(ticker.alias("ticker"), "date_text", "open", "high", "low", "close", "volume")


def first_write_wins(feed: DataFrame, keys: list[str] = ("ticker", "price_date"),
                     order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per key, the whole row that arrived first by ``order``.

    Ties on the order (a file landed twice) are broken on the remaining
    values, so the result is deterministic; values never disqualify a row.
    ``feed`` must already hold the key columns.
    """
    keys = list(keys)
    rest = [c for c in feed.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("first")
    return feed.groupBy(*keys).agg(first).select(*keys, "first.*")


def _date_text_from(start: Column) -> Column:
    return F.date_format(start, "yyyy-MM-dd")


def first_landed(feed: DataFrame, as_of: _dt.date | None, months: int) -> DataFrame:
    """The landed row that arrived first of each ticker and day, with its ``price_date``.

    Days older than the lookback are left out (``as_of=None`` keeps every
    date). The lookback is also stated on the raw text: date_text starts with
    the ISO date, so ``date_text >= start`` holds exactly when the date does,
    and that form reaches the Parquet scan as a pushed filter.
    """
    rows = feed.select(*PRICE_FEED.fieldNames())
    if as_of is not None:
        start = lookback_start(as_of, months)
        rows = rows.where(F.col("date_text") >= _date_text_from(start))
    rows = coerce_price_date(rows)
    if as_of is not None:
        rows = rows.where(F.col("price_date") >= lookback_start(as_of, months))
    else:
        rows = rows.where(F.col("price_date").isNotNull())
    return first_write_wins(rows)


def prepare_price_batch(feed: DataFrame, watchlist: DataFrame, as_of: _dt.date | None,
                        months: int) -> DataFrame:
    """One clean-typed bar per tracked ticker and day, ready to store.

    The first arrival of each (ticker, price_date) within the lookback is
    kept (:func:`first_landed`). Only those rows meet the watchlist, so
    however large it is, a ticker that fills much of the feed is reduced
    before anything is shuffled by ticker. What is left is adjusted and typed.
    """
    first = first_landed(feed, as_of, months)
    tracked = first.join(watchlist.select("ticker"), on="ticker", how="left_semi")
    return coerce_price_types(adjust_prices(tracked), FEED_PRICES).select(*BAR_COLUMNS)


# Vendor header spellings, lower-cased with spaces and underscores removed,
# mapped to the feed's column names. The first column of a two-level header
# is labelled "price", and a date index written out is "date", "datetime"
# or unnamed ("index", "_c0").
HEADER_ALIASES = {
    "date": "date_text", "datetime": "date_text", "price": "date_text",
    "index": "date_text", "c0": "date_text", "datetext": "date_text", "pricedate": "date_text",
    "open": "open", "high": "high", "low": "low", "close": "close",
    "adjclose": "adj_close", "volume": "volume", "ticker": "ticker",
}


def _first_level(name: str) -> str:
    """First level of a flattened two-level header: "('Close', 'X')" -> "Close"."""
    text = name.strip()
    tuple_form = re.match(r"^\(\s*'([^']*)'", text)
    if tuple_form:
        return tuple_form.group(1)
    for sep in ("|", "/", ":"):
        if sep in text:
            return text.split(sep, 1)[0]
    return text


def second_level(name: str) -> str | None:
    """Second level of a flattened two-level header: "('Close', 'X')" -> "X"."""
    text = name.strip()
    tuple_form = re.match(r"^\(\s*'[^']*'\s*,\s*'([^']*)'", text)
    if tuple_form:
        return tuple_form.group(1) or None
    for sep in ("|", "/", ":"):
        if sep in text:
            return text.split(sep, 1)[1].strip() or None
    return None


def _one_row_per_ticker(frame: DataFrame) -> DataFrame:
    """A frame with columns of several tickers, as one row per ticker and line."""
    own: dict[str, dict[str, str]] = {}
    for column in frame.columns:
        ticker, meaning = second_level(column), HEADER_ALIASES.get(header_key(column))
        if ticker and meaning not in (None, "date_text", "ticker"):
            own.setdefault(ticker, {}).setdefault(meaning, column)
    if len(own) < 2:
        return frame
    meanings = sorted({m for columns in own.values() for m in columns})
    shared = [F.col(f"`{c}`") for c in frame.columns if not any(c in columns.values() for columns in own.values())]
    bars = [F.struct(F.lit(ticker).alias("ticker"), *[
        (F.col(f"`{columns[m]}`").cast("string") if m in columns else F.lit(None).cast("string")).alias(m)
        for m in meanings]) for ticker, columns in own.items()]
    return frame.select(*shared, F.inline(F.array(*bars)))


def header_key(name: str) -> str:
    return re.sub(r"[\s_]+", "", _first_level(name)).lower()


def normalize_columns(frame: DataFrame) -> DataFrame:
    """Bind a vendor frame's columns to the feed's names, whatever the layout.

    Handles capitalised or reordered names, a written-out date index, and
    two-level headers. Where the second level names several tickers, each
    line gives one row per ticker, with its ``ticker``. Lines that are the
    second and third rows of a two-level header ("Ticker,...", "Date,,,")
    carry no date and are dropped. Prices and volume become doubles with
    NaN kept. Columns with no known meaning (other than the feed's
    bookkeeping columns) are dropped.
    """
    frame = _one_row_per_ticker(frame)
    renames: dict[str, str] = {}
    for column in frame.columns:
        target = column if column in PRICE_FEED.fieldNames() else HEADER_ALIASES.get(header_key(column))
        if target is not None and target not in renames.values():
            renames[column] = target
    bound = frame.select(*[F.col(f"`{src}`").alias(dst) for src, dst in renames.items()])
    typed = {}
    for column in FEED_PRICES + ["adj_close", "volume"]:
        if column in bound.columns:
            typed[column] = F.col(column).cast("double")
    if "date_text" in bound.columns:
        typed["date_text"] = F.col("date_text").cast("string")
    bound = bound.withColumns(typed)
    if "date_text" in bound.columns:
        bound = bound.where(bar_date(F.col("date_text")).isNotNull())
    ordered = [c for c in PRICE_FEED.fieldNames() if c in bound.columns]
    return bound.select(*ordered)


__all__ = [
    "adjust_prices", "coerce_price_date", "coerce_price_types", "first_write_wins",
    "lookback_filter", "normalize_columns", "prepare_price_batch", "tag_ticker",
    "nan_to_null",
]
