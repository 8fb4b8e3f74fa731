"""Daily runs made up for after an outage, one per missed report date.

Each run sees the feed as it stood at the end of its date: it loads, checks
and refreshes the stored marts, and is then noted in ``report_runs``. Starting
again after a stop skips noted runs and repeats the one that stopped, which
ends as if it had never stopped. The feed is reduced to first arrivals once, for
all runs, and the stored bars are counted once: the loads tell what they add.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.feed import first_landed
from tickerlake.operators.quality import quality_verdict
from tickerlake.plans.incremental import build_mart, refresh_pending
from tickerlake.plans.ingestion import run_ingestion
from tickerlake.plans.quality import run_quality_checks
from tickerlake.schemas import PRICE_FEED, REPORT_RUNS
from tickerlake.session import shared_dir
from tickerlake.sinks.warehouse import Warehouse


def landed_by(feed: DataFrame, day: _dt.date) -> DataFrame:
    """The feed rows fetched up to the end of ``day`` (UTC)."""
    end = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
    return feed.where(F.col("fetched_at") < F.lit(end).cast("timestamp"))


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """The last days of the months from ``first`` to ``last``, both included."""
    days = (first + _dt.timedelta(days=n) for n in range((last - first).days + 1))
    return [day for day in days if (day + _dt.timedelta(days=1)).day == 1]


def first_arrivals(feed: DataFrame, first: _dt.date, last: _dt.date, months: int) -> DataFrame:
    """What the loads of the report dates from ``first`` to ``last`` need of the feed, in its columns.

    A row that arrived first of all is also the first of those fetched by an
    earlier date, so one row per ticker and day serves every load. One more row
    per ticker, without a date, tells when anything of it had landed.
    """
    landed = landed_by(feed, last)
    seen = landed.groupBy("ticker").agg(F.min("fetched_at").alias("fetched_at"))
    bars = first_landed(landed, first, months).select(*PRICE_FEED.fieldNames())
    return bars.unionByName(seen, allowMissingColumns=True)


def _note(spark: SparkSession, house: Warehouse, as_of: _dt.date, finished: bool, bars: int,
          issues: int | None = None, mart_rows: int | None = None) -> None:
    house.append(spark.createDataFrame([(as_of, finished, bars, issues, mart_rows)], REPORT_RUNS), "report_runs")


def catch_up_runs(spark: SparkSession, house: Warehouse, feed: DataFrame, watchlist: DataFrame,
                  report_dates: list[_dt.date], months: int, market: str) -> DataFrame:
    """Run every report date that is not noted yet, in order.

    Returns per date the bars ``inserted``, the ``issues`` that the check found
    and the rows of the stored mart after the run.
    """
    noted = {(r.as_of, r.finished): r.bars for r in house.read(spark, "report_runs").collect()}
    missed = [day for day in sorted(report_dates) if (day, True) not in noted]
    if missed:
        shared_dir(spark)
        feed = first_arrivals(feed, missed[0], missed[-1], months).checkpoint(eager=True)
        bars = house.read(spark, "daily_prices").count()
    for as_of in missed:
        stored = noted.get((as_of, False))
        if stored is None:
            stored = bars
            _note(spark, house, as_of, False, stored)
        inserted = run_ingestion(spark, house, landed_by(feed, as_of), watchlist, as_of, months, market)
        bars += inserted.agg(F.coalesce(F.sum("inserted"), F.lit(0))).first()[0]
        issues = quality_verdict(run_quality_checks(spark, house, as_of)).first()["total_issues"]
        if house.read(spark, "mart_changes").isEmpty():
            build_mart(spark, house, as_of)
        else:
            refresh_pending(spark, house, as_of)
        # The stored summary counts the mart rows of each ticker.
        mart_rows = house.read(spark, "mart_ticker_summary").agg(F.coalesce(F.sum("trading_days"), F.lit(0))).first()[0]
        _note(spark, house, as_of, True, bars - stored, issues, mart_rows)
    return (house.read(spark, "report_runs").where(F.col("finished") & F.col("as_of").isin(list(report_dates)))
            .select("as_of", F.col("bars").alias("inserted"), "issues", "mart_rows"))
