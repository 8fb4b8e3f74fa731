"""Repairing stored bars, and the nightly report of what a load and a repair changed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.quality import breaks_any, default_rules, sound_bars
from tickerlake.operators.repairs import REPAIRABLE, first_sound_bars, with_replacements
from tickerlake.plans.ingestion import run_ingestion
from tickerlake.plans.quality import append_quality_log, run_violations
from tickerlake.schemas import PRICE_KEY
from tickerlake.session import shared_dir
from tickerlake.sinks.warehouse import Warehouse


def repair_prices(spark: SparkSession, house: Warehouse, feed: DataFrame, as_of: _dt.date) -> DataFrame:
    """Give each stored bar that breaks a rule the values of the first sound landed bar of its day.

    Only months with a repaired bar are written anew (see
    :meth:`Warehouse.replace_months`); every other bar in them stays as it is.
    Returns the bars that broke a rule with their values afterwards and whether
    they were ``repaired``.
    """
    rules = default_rules(as_of)
    shared_dir(spark)
    broken = house.read(spark, "daily_prices").where(breaks_any(rules))
    outcome = with_replacements(broken, first_sound_bars(feed, rules), rules).checkpoint(eager=True)
    month = F.trunc("price_date", "month")
    months = [r[0] for r in outcome.where("repaired").select(month).distinct().collect()]
    if months:  # one entry per calendar month
        # The outcome holds every bar that broke a rule, so the sound ones are all that is left to read.
        sound = sound_bars(house.read_price_months(spark, months), rules)
        house.replace_months(spark, sound.unionByName(outcome.where(month.isin(months)).drop("repaired")), months)
    return outcome.select(*PRICE_KEY, *REPAIRABLE, "repaired")


def quality_changes(spark: SparkSession, house: Warehouse, before: str, after: str) -> DataFrame:
    """Violations of two logged checks, told apart as new, standing or resolved.

    One row per ticker, date and rule that either run found.
    """
    key = ["ticker", "price_date", "check_name", "issue"]
    first = run_violations(spark, house, before).select(*key, F.lit(1).alias("_run"))
    second = run_violations(spark, house, after).select(*key, F.lit(2).alias("_run"))
    seen = first.unionByName(second).groupBy(*key).agg(F.min("_run").alias("_from"), F.max("_run").alias("_to"))
    status = F.when(F.col("_from") == 2, "new").when(F.col("_to") == 1, "resolved").otherwise("standing")
    return seen.select(*key, status.alias("status"))


def run_nightly_quality(spark: SparkSession, house: Warehouse, feed: DataFrame, watchlist: DataFrame,
                        as_of: _dt.date, months: int, market: str) -> DataFrame:
    """Check, load, repair and check again; returns what changed between the checks."""
    before = append_quality_log(spark, house, house.read(spark, "daily_prices"), as_of)
    run_ingestion(spark, house, feed, watchlist, as_of, months, market)
    repair_prices(spark, house, feed, as_of)
    after = append_quality_log(spark, house, house.read(spark, "daily_prices"), as_of)
    return quality_changes(spark, house, before, after)
