"""Per-ticker indicators over a daily series.

A series is one ticker's rows ordered by ``price_date``. Frames count rows,
not calendar days, and may be shorter at the start of a series. All
indicators of one select share a single window specification, so Catalyst
plans them as one shuffle and one Window node. Rows that stand for several
copies carry their number, so a large group of copies never lands in one task
(see :func:`with_indicators`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.functions.decimals import (
    price_ticks,
    rounded_mean,
    rounded_return_pct,
    rounded_sample_std,
)
from tickerlake.settings import LONG_WINDOW, SHORT_WINDOW


def series_window(partition: str = "ticker", order: tuple[str, ...] = ("price_date",)) -> WindowSpec:
    return Window.partitionBy(partition).orderBy(*order)


def _trailing(window: WindowSpec, rows: int) -> WindowSpec:
    return window.rowsBetween(-(rows - 1), Window.currentRow)


def _moments(close: Column, window: WindowSpec, rows: int, tag: str) -> dict[str, Column]:
    """Count, sum, and (for the spread) tick sums over a trailing frame."""
    frame = _trailing(window, rows)
    ticks = price_ticks(close)
    return {
        f"_n{tag}": F.count(close).over(frame),
        f"_sum{tag}": F.sum(close).over(frame),
        f"_ts{tag}": F.sum(ticks).over(frame),
        f"_tq{tag}": F.sum(ticks * ticks).over(frame),
    }


# Window aggregates each indicator needs, and how it is finished from them.
_NEEDS = {
    "ma_20d": ["_n20", "_sum20"],
    "ma_50d": ["_n50", "_sum50"],
    "prev_close": ["_prev"],
    "daily_return_pct": ["_prev"],
    "volatility_20d": ["_n20", "_ts20", "_tq20"],
}


def _finish(name: str) -> Column:
    c = F.col
    if name == "ma_20d":
        return rounded_mean(c("_sum20"), c("_n20"))
    if name == "ma_50d":
        return rounded_mean(c("_sum50"), c("_n50"))
    if name == "prev_close":
        return c("_prev")
    if name == "daily_return_pct":
        return rounded_return_pct(c("close"), c("_prev"))
    return rounded_sample_std(c("_n20"), c("_ts20"), c("_tq20"))


# A frame looks back at most LONG_WINDOW - 1 rows, so among many copies of
# one row only the first LONG_WINDOW can differ; every later copy has the
# values of a frame made of that row alone.
COPY_SPAN = LONG_WINDOW

# Rows generated per task when the copies beyond COPY_SPAN are written out.
COPY_CHUNK = 100_000


def _constant_moments(close: Column) -> dict[str, Column]:
    """Frame aggregates of a copy whose frames hold only copies of its row."""
    ticks = price_ticks(close)
    has = F.when(close.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    out = {"_prev": close}
    for rows, tag in ((SHORT_WINDOW, "20"), (LONG_WINDOW, "50")):
        out.update({
            f"_n{tag}": has * F.lit(rows),
            f"_sum{tag}": close * F.lit(rows),
            f"_ts{tag}": ticks * F.lit(rows),
            f"_tq{tag}": ticks * ticks * F.lit(rows),
        })
    return out


def _spread_copies(rows: DataFrame, count: str) -> DataFrame:
    """Each row written ``count`` times, in chunks spread over tasks."""
    chunks = rows.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / F.lit(COPY_CHUNK)).cast("int"))))
    sized = chunks.withColumn("_size", F.least(F.lit(COPY_CHUNK), F.col(count) - F.col("_chunk") * COPY_CHUNK))
    spread = sized.repartition("ticker", "_chunk")
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_size").cast("int"))))


def with_indicators(prices: DataFrame, names: list[str], keep: list[str],
                    order: tuple[str, ...] = ("price_date",), copies: str | None = None) -> DataFrame:
    """``keep`` columns followed by the named indicators, in that order.

    Rows are ordered per ticker by ``order``; later columns of ``order``
    only break ties between rows of one date, and remaining ties are
    broken on the other columns (copies of a row are interchangeable).

    Without ``copies`` each row is one position of its series, and the plan
    is one shuffle by ticker and one Window. With it, that column says how
    many copies a row stands for. Each row then takes at most ``COPY_SPAN``
    positions in the window. Copies beyond these all see a frame of their own
    row only, so their values come from a projection, and they are written
    out in chunks spread over tasks.

    The rounded indicators are finished from the frame aggregates in a
    following projection, so no aggregate is evaluated twice.
    """
    columns = list(dict.fromkeys(["ticker", *order, *keep, "close"]))
    ties = [c for c in columns if c not in ("ticker", *order)]
    if copies is None:
        positions = prices.select(*columns)
        window = series_window(order=(*order, *ties))
    else:
        counted = prices.select(*columns, F.col(copies).alias("_k"))
        span = F.least(F.col("_k"), F.lit(COPY_SPAN)).cast("int")
        positions = counted.withColumn("_j", F.explode(F.sequence(F.lit(1), span)))
        window = series_window(order=(*order, *ties, "_j"))
    close = F.col("close")
    available = {
        **_moments(close, window, SHORT_WINDOW, "20"),
        **_moments(close, window, LONG_WINDOW, "50"),
        "_prev": F.lag(close, 1).over(window),
    }
    needed = sorted({a for n in names for a in _NEEDS[n]})
    framed = positions.select(*columns, *[available[a].alias(a) for a in needed])

    finished = [*keep, *[_finish(n).alias(n) for n in names]]
    if copies is None:
        return framed.select(*finished)

    constant = _constant_moments(close)
    beyond = counted.where(F.col("_k") > F.lit(COPY_SPAN)).select(
        *columns, (F.col("_k") - F.lit(COPY_SPAN)).alias("_extra"), *[constant[a].alias(a) for a in needed])
    repeated = _spread_copies(beyond, "_extra").select(*columns, *needed)

    return framed.unionByName(repeated).select(*finished)


def ma_20d(prices: DataFrame) -> DataFrame:
    return with_indicators(prices, ["ma_20d"], ["ticker", "price_date"])


def ma_50d(prices: DataFrame) -> DataFrame:
    return with_indicators(prices, ["ma_50d"], ["ticker", "price_date"])


def prev_close(prices: DataFrame) -> DataFrame:
    return with_indicators(prices, ["prev_close"], ["ticker", "price_date"])


def daily_return(prices: DataFrame) -> DataFrame:
    return with_indicators(prices, ["daily_return_pct"], ["ticker", "price_date"])


def volatility_20d(prices: DataFrame) -> DataFrame:
    return with_indicators(prices, ["volatility_20d"], ["ticker", "price_date"])


def moving_averages(prices: DataFrame) -> DataFrame:
    """Raw-layer view: close with its 20- and 50-row moving averages."""
    return with_indicators(prices, ["ma_20d", "ma_50d"], ["ticker", "price_date", "close"])


def daily_returns(prices: DataFrame) -> DataFrame:
    """Raw-layer view: close, previous close and daily return."""
    return with_indicators(prices, ["prev_close", "daily_return_pct"],
                           ["ticker", "price_date", "close"])


def volatility(prices: DataFrame) -> DataFrame:
    """Raw-layer view: close with its 20-row rolling volatility."""
    return with_indicators(prices, ["volatility_20d"], ["ticker", "price_date", "close"])
