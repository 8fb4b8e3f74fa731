"""The stored mart, refreshed after a load for the tickers the load touched.

A load changes the mart of a ticker only if it appended bars of that ticker
(a late bar moves the windows of up to 49 later rows) or a stocks row with
that ticker (the join then gives another copy of every bar). The refresh

1. finds, per touched ticker, the first date whose rows can change
   (``since``: its earliest new clean bar, or its whole history when it got
   a stocks row), from the load's appended rows only;
2. finds how far back the windows of those rows reach: the latest date
   leaving 49 clean bars before ``since``, from per-day counts of the months
   around it;
3. recomputes the mart of the touched tickers from that date on, with the
   same plan as a full build, and keeps the rows from ``since`` on;
4. appends those rows as a new generation, then names in ``mart_changes``
   the tickers and dates whose older rows it replaces (see
   :mod:`tickerlake.sinks.warehouse`).

No stored row is rewritten. Rows before ``since`` cannot change (frames only
look back) and rows from ``since`` on see the same frames as in a full build,
so the stored mart equals a full rebuild row for row. A build or refresh that
stops before its last step leaves the marts as they were. Reads skip replaced
rows; :func:`compact_marts` makes them as cheap as after a full build.

A build, and a refresh of all that is pending, note in ``mart_sources`` which
data files of the source tables they saw and for which report date. The next
refresh then reads only files added since and bars whose date has come; without
a usable note it compares the whole mart with the whole tables.
"""

from __future__ import annotations

import datetime as _dt
import time

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.operators.marts import counted_stocks, mart_stock_analytics, mart_ticker_summary
from tickerlake.operators.staging import stg_daily_prices
from tickerlake.schemas import BAR_COLUMNS, DAILY_PRICES, MART_SOURCES, PRICE_KEY, STOCKS
from tickerlake.settings import LONG_WINDOW
from tickerlake.session import shared_dir
from tickerlake.sinks.warehouse import GENERATION, MARTS, Warehouse

# Rows a recomputed mart row can look back on: the long frame's reach.
CONTEXT_ROWS = LONG_WINDOW - 1

# Calendar days that nearly always hold CONTEXT_ROWS bars. A ticker with fewer
# bars in them is read from its first bar on.
CONTEXT_DAYS = 3 * LONG_WINDOW


def next_generation(spark: SparkSession, house: Warehouse) -> int:
    """A number above every finished generation, new even after one that stopped half way."""
    last = house.read(spark, "mart_changes").agg(F.max(GENERATION)).first()[0] or 0
    return max(last + 1, time.time_ns() // 1000)


def source_files(spark: SparkSession, house: Warehouse) -> dict[str, set[str]]:
    """The data files that each source table consists of now."""
    return {table: set(spark.table(house.name(table)).inputFiles()) for table in ("daily_prices", "stocks")}


def _note_sources(spark: SparkSession, house: Warehouse, files: dict[str, set[str]], as_of: _dt.date,
                  generation: int) -> None:
    """Note what a generation shows; it counts once the generation does."""
    rows = [(table, file, as_of, generation) for table, names in files.items() for file in sorted(names)]
    house.append(spark.createDataFrame(rows, MART_SOURCES).coalesce(1), "mart_sources")


def publish_marts(spark: SparkSession, house: Warehouse, marts: dict[str, DataFrame],
                  files: dict[str, set[str]] | None = None, as_of: _dt.date | None = None) -> int:
    """Store whole marts as a new generation; all of them count from one moment on. Returns the generation.

    ``files`` are the source files whose every row the marts show as of ``as_of``, where that is so.
    """
    generation = next_generation(spark, house)
    if files is not None:
        _note_sources(spark, house, files, as_of, generation)
    number = F.lit(generation).alias(GENERATION)
    for table, rows in marts.items():
        house.append(rows.select("*", number), table)
    house.append(spark.range(1).select(F.lit(None).alias("ticker"), F.lit(None).alias("since"), number), "mart_changes")
    return generation


def build_mart(spark: SparkSession, house: Warehouse, as_of: _dt.date) -> None:
    """Full build: compute both marts over the stored tables and store them."""
    files = source_files(spark, house)
    prices, stocks = house.read(spark, "daily_prices"), house.read(spark, "stocks")
    publish_marts(spark, house, {"mart_stock_analytics": mart_stock_analytics(prices, stocks, as_of),
                                 "mart_ticker_summary": mart_ticker_summary(prices, stocks, as_of)}, files, as_of)


def compact_marts(spark: SparkSession, house: Warehouse) -> None:
    """Store the marts' current rows as one generation, so reads skip what refreshes replaced."""
    publish_marts(spark, house, {table: house.read(spark, table) for table in MARTS})


def pending_starts(spark: SparkSession, house: Warehouse, as_of: _dt.date) -> DataFrame:
    """(ticker, since): from which date the stored mart differs from the stored tables.

    A clean bar that the mart lacks, or shows with other values, counts from
    its date on: bars of any earlier load, repaired ones, or those dated up to a
    later report date. A ticker whose other rows are not as many as its bars and
    stocks rows ask for is pending as a whole: a stocks row was added, a bar was
    dropped, or the report date went back.
    """
    stored = house.read(spark, "mart_stock_analytics")
    clean = stg_daily_prices(house.read(spark, "daily_prices"), as_of)
    shown = stored.select(*[F.col(c).alias(f"_{c}") for c in BAR_COLUMNS]).distinct()
    same = reduce(Column.__and__, [F.col(c) == F.col(f"_{c}") for c in PRICE_KEY]
                  + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BAR_COLUMNS if c not in PRICE_KEY])
    pending = clean.join(shown, same, "left_anti").select(*PRICE_KEY).distinct()
    by_bars = pending.groupBy("ticker").agg(F.min("price_date").alias("since"))

    # Rows per ticker, name and market on dates without a pending bar.
    settled = clean.join(pending, PRICE_KEY, "left_anti").groupBy("ticker").agg(F.count("*").alias("_bars"))
    wanted = settled.join(counted_stocks(house.read(spark, "stocks")), "ticker", "left").select(
        "ticker", "name", "market", (F.col("_bars") * F.coalesce("copies", F.lit(1))).alias("_rows"))
    present = (stored.join(pending, PRICE_KEY, "left_anti").groupBy("ticker", "name", "market")
               .agg((-F.count("*")).alias("_rows")))
    uneven = (wanted.unionByName(present).groupBy("ticker", "name", "market").agg(F.sum("_rows").alias("_rows"))
              .where("_rows <> 0").select("ticker", F.lit(None).cast("date").alias("since")))
    return _earliest(by_bars.unionByName(uneven))


def noted_starts(spark: SparkSession, house: Warehouse, as_of: _dt.date,
                 files: dict[str, set[str]]) -> DataFrame | None:
    """(ticker, since) from what was added to the source tables since the newest generation.

    None where that can't tell: the generation has no note, files that it saw
    were replaced, or the report date went back.
    """
    newest = house.read(spark, "mart_changes").agg(F.max(GENERATION)).first()[0]
    noted = house.read(spark, "mart_sources").where(F.col(GENERATION) == F.lit(newest)).collect()
    shown = {table: {r.file for r in noted if r.source_table == table} for table in files}
    if not noted or noted[0].as_of > as_of or any(not shown[table] <= files[table] for table in files):
        return None

    def added(table, schema):
        paths = [unquote(file) for file in sorted(files[table] - shown[table])]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    due = house.read_prices_since(spark, noted[0].as_of).where(F.col("price_date") > F.lit(noted[0].as_of))
    return change_starts(added("daily_prices", DAILY_PRICES).unionByName(due), added("stocks", STOCKS), as_of)


def refresh_pending(spark: SparkSession, house: Warehouse, as_of: _dt.date) -> DataFrame:
    """Bring the stored marts up to the stored tables; returns the touched tickers."""
    files = source_files(spark, house)
    starts = noted_starts(spark, house, as_of, files)
    if starts is None:
        starts = pending_starts(spark, house, as_of)
    return store_changes(spark, house, starts, as_of, files)


def _earliest(starts: DataFrame) -> DataFrame:
    """Each ticker's earliest ``since``; NULL, its whole history, comes before all dates."""
    whole = F.count_if(F.col("since").isNull()) > 0
    return starts.groupBy("ticker").agg(F.when(~whole, F.min("since")).alias("since"))


def change_starts(new_prices: DataFrame, new_stocks: DataFrame, as_of: _dt.date) -> DataFrame:
    """(ticker, since): from which date a load can change a ticker's mart rows.

    A new clean bar changes its own row and later ones, so ``since`` is the
    ticker's earliest new clean bar; bars the cleaning filter drops change
    nothing. A new stocks row adds a copy of every bar, so ``since`` is
    NULL: the whole history.
    """
    by_bars = stg_daily_prices(new_prices, as_of).groupBy("ticker").agg(F.min("price_date").alias("since"))
    by_stocks = (new_stocks.where(F.col("ticker").isNotNull()).select("ticker").distinct()
                 .withColumn("since", F.lit(None).cast("date")))
    return _earliest(by_bars.unionByName(by_stocks))


def context_starts(stored: DataFrame, starts: DataFrame) -> DataFrame:
    """(ticker, context_from): the latest date that leaves CONTEXT_ROWS of the
    ``stored`` rows before ``since``; no row when the CONTEXT_DAYS before it hold
    fewer (read the ticker whole).

    ``stored`` are mart rows or clean bars; a bar gives one mart row or more, so
    its context is never too short. Counts rows per date (one small row per
    ticker and day) and sums them from ``since`` backwards, so no ticker's rows
    are gathered.
    """
    dated = starts.where(F.col("since").isNotNull())
    per_day = (
        stored.select("ticker", "price_date").join(dated, on="ticker")
        .where((F.col("price_date") < F.col("since")) & (F.col("price_date") >= F.date_sub("since", CONTEXT_DAYS)))
        .groupBy("ticker", "price_date").agg(F.count(F.lit(1)).alias("_rows"))
    )
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("price_date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = per_day.withColumn("_behind", F.sum("_rows").over(newest_first)).where(
        F.col("_behind") >= F.lit(CONTEXT_ROWS))
    return reached.groupBy("ticker").agg(F.max("price_date").alias("context_from"))


def refresh_mart(spark: SparkSession, house: Warehouse, new_prices: DataFrame,
                 new_stocks: DataFrame, as_of: _dt.date) -> DataFrame:
    """Store anew the mart rows a load can change; returns the touched tickers."""
    return store_changes(spark, house, change_starts(new_prices, new_stocks, as_of), as_of)


def store_changes(spark: SparkSession, house: Warehouse, starts: DataFrame, as_of: _dt.date,
                  files: dict[str, set[str]] | None = None) -> DataFrame:
    """Compute and store the mart rows of each ticker from its ``since`` on.

    The CONTEXT_ROWS rows before them are read as window context. A ticker's
    summary is aggregated anew from its clean bars. ``files`` are the source
    files that the marts show in full afterwards, where that is so.
    """
    shared_dir(spark)
    starts = starts.where(F.col("ticker").isNotNull()).checkpoint(eager=True)
    first = starts.agg(F.date_sub(F.min("since"), CONTEXT_DAYS)).first()[0]
    around = stg_daily_prices(house.read_prices_since(spark, first), as_of)
    plan = starts.join(context_starts(around, starts), on="ticker", how="left").checkpoint(eager=True)

    reads_from = F.col("since").isNull() | F.col("context_from").isNull() | (
        F.col("price_date") >= F.col("context_from"))
    # One row: the earliest date any touched ticker reads from (None when
    # one needs its whole history); it prunes the month partitions read.
    whole, earliest = plan.agg(
        F.count_if(F.col("since").isNull() | F.col("context_from").isNull()),
        F.min("context_from")).first()
    stored_prices = house.read_prices_since(spark, None if whole else earliest)
    prices = (stored_prices.join(plan, on="ticker").where(reads_from)
              .select(*DAILY_PRICES.fieldNames()))
    stocks = house.read(spark, "stocks").join(plan.select("ticker"), on="ticker", how="left_semi")
    changed = F.col("since").isNull() | (F.col("price_date") >= F.col("since"))
    generation = next_generation(spark, house)
    recomputed = (
        mart_stock_analytics(prices, stocks, as_of)
        .join(plan.select("ticker", "since"), on="ticker").where(changed)
        .withColumn(GENERATION, F.lit(generation))
    )
    house.append(recomputed, "mart_stock_analytics")
    touched = house.read(spark, "daily_prices").join(plan.select("ticker"), on="ticker", how="left_semi")
    house.append(mart_ticker_summary(touched, stocks, as_of).withColumn(GENERATION, F.lit(generation)), "mart_ticker_summary")
    if files is not None:
        _note_sources(spark, house, files, as_of, generation)
    house.append(plan.select("ticker", "since", F.lit(generation).alias(GENERATION)), "mart_changes")
    return plan.select("ticker")
