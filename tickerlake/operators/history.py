"""What the vendor's repeated fetches tell about the past: versions and one price basis.

Every fetch returns a ticker's last months anew, and dividends and splits
restate the bars in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.coerce import bar_date, nan_to_null
from tickerlake.operators.feed import ARRIVAL_ORDER, adjust_prices
from tickerlake.schemas import PRICE, PRICE_KEY

VERSIONED = ["open", "high", "low", "close", "volume"]

# Two floats further apart than this share of the larger one are different prices.
TOLERANCE = 1e-6

# Bars to each side whose ratios decide on a bar's factor: enough to outvote a few wrong prices.
NEIGHBOURS = 5


def _differs(now: Column, before: Column) -> Column:
    apart = F.abs(now - before) > F.greatest(F.abs(now), F.abs(before)) * TOLERANCE
    return F.coalesce(apart, now.isNull() != before.isNull())


def _adjusted_bars(feed: DataFrame) -> DataFrame:
    """Landed lines with their date, on the adjusted basis, missing numbers as NULL."""
    return adjust_prices(feed).select(
        "ticker", bar_date(F.col("date_text")).alias("price_date"), *ARRIVAL_ORDER,
        *[nan_to_null(F.col(c)).alias(c) for c in VERSIONED])


def price_versions(feed: DataFrame) -> DataFrame:
    """Every version of every bar as the vendor restated it, with the time in which it was known.

    A bar's lines are compared in order of arrival; one that repeats the values
    before it starts no version. The last version has no ``known_until``.
    """
    by_arrival = Window.partitionBy(*PRICE_KEY).orderBy(*ARRIVAL_ORDER, *VERSIONED)
    changed = reduce(Column.__or__, [_differs(F.col(c), F.lag(c).over(by_arrival)) for c in VERSIONED])
    first = F.row_number().over(by_arrival) == 1
    starts = _adjusted_bars(feed).withColumn("_starts", first | changed).where("_starts")
    return starts.select(
        *PRICE_KEY, F.row_number().over(by_arrival).cast("bigint").alias("version"), F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(by_arrival).alias("known_until"), *VERSIONED)


def fetch_factors(closes: DataFrame) -> DataFrame:
    """Per ticker and fetch, the factor from its price basis to that of the ticker's newest fetch.

    Two fetches in a row share most of their dates. All bars of the earlier one
    are older than what restated them in the later one, so their ratio is one
    number, taken as the median over the shared dates. The factors to the newest
    fetch are products of these steps. Fetches without shared dates are taken to
    be on one basis.
    """
    fetch = ["fetched_at", "source_file"]
    in_order = Window.partitionBy("ticker").orderBy(*fetch)
    fetches = closes.select("ticker", *fetch).distinct().withColumn("_fetch", F.row_number().over(in_order))
    numbered = closes.join(fetches, ["ticker", *fetch])
    of_bar = Window.partitionBy(*PRICE_KEY).orderBy("_fetch")
    ratios = numbered.select("ticker", F.lag("_fetch").over(of_bar).alias("_before"), "_fetch",
                             (F.col("close") / F.lag("close").over(of_bar)).alias("_ratio"))
    steps = ratios.where("_before = _fetch - 1").groupBy("ticker", F.col("_before").alias("_fetch")).agg(F.median("_ratio").alias("_step"))
    # Rounding noise must not add up over hundreds of fetches.
    step = F.when(F.abs(F.col("_step") - 1) > TOLERANCE, F.col("_step")).otherwise(1.0)
    later = Window.partitionBy("ticker").orderBy("_fetch").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return fetches.join(steps, ["ticker", "_fetch"], "left").select("ticker", *fetch, F.product(step).over(later).alias("to_newest"))


def rebase_history(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """The stored bars on the price basis of each ticker's newest fetch, with the ``factor`` applied.

    A stored bar keeps the basis of the fetch that brought it. Where a later
    fetch has its date, the ratio of the restated close to the stored one tells
    how far the basis has moved; the median with the bars around it counts, so
    that a wrong stored price doesn't. Bars older than all fetches take the
    factor of the oldest bar that has one. Tickers without fetches keep their
    prices. Volumes are not changed.
    """
    closes = _adjusted_bars(feed).where("close > 0 AND price_date IS NOT NULL").groupBy(*PRICE_KEY, "fetched_at", "source_file").agg(
        F.min_by("close", "line_no").alias("close"))
    newest = closes.join(fetch_factors(closes), ["ticker", "fetched_at", "source_file"]).groupBy(*PRICE_KEY).agg(
        F.max_by(F.col("close") * F.col("to_newest"), F.struct("fetched_at", "source_file")).alias("_restated"))
    ratio = F.when(F.col("close") > 0, F.col("_restated") / F.col("close").cast("double"))
    by_date = Window.partitionBy("ticker").orderBy("price_date")
    around = by_date.rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    onwards = by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = F.array_sort(F.collect_list("_ratio").over(around))
    own = F.when(F.col("_restated").isNotNull(), F.get(near, F.floor(F.size(near) / 2).cast("int")))  # the median
    known = prices.join(newest, PRICE_KEY, "left").withColumn("_ratio", ratio).withColumn("_own", own)
    factor = F.coalesce(F.first("_own", ignorenulls=True).over(onwards), F.last("_own", ignorenulls=True).over(before), F.lit(1.0))
    rounded = F.when(F.abs(F.col("factor") - 1) > 1e-4, F.col("factor")).otherwise(1.0)  # four places of a price can't tell
    rebased = known.withColumn("factor", factor).withColumn("factor", rounded)
    return rebased.select(*PRICE_KEY, *[F.round(F.col(c).cast("double") * F.col("factor"), 4).cast(PRICE).alias(c)
                                        for c in VERSIONED if c != "volume"], "volume", "factor")
