"""The whole daily run in one application: load, check, publish, test.

Quality results never stop a later step. The source tests run last; their
failures are logged, and raised only when ``strict`` is set.
"""

from __future__ import annotations

import datetime as _dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.contracts import raise_on_failures, source_tests
from tickerlake.plans.ingestion import LoadReport, load_prices
from tickerlake.plans.publish import publish_all
from tickerlake.plans.quality import run_quality_checks
from tickerlake.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunReport(NamedTuple):
    load: LoadReport
    quality: DataFrame
    views: DataFrame
    tests: DataFrame


def run_end_to_end(spark: SparkSession, house: Warehouse, feed: DataFrame, watchlist: DataFrame,
                   as_of: _dt.date, months: int, market: str, strict: bool = False) -> RunReport:
    load = load_prices(spark, house, feed, watchlist, as_of, months, market)
    quality = run_quality_checks(spark, house, as_of)
    views = publish_all(spark, house, as_of)
    tests = source_tests(house.read(spark, "daily_prices"), house.read(spark, "stocks"))
    if strict:
        raise_on_failures(tests)
    else:
        failing = tests.where("NOT passed").count()
        if failing:
            log.warning("%d source tests failed; see the test results", failing)
    return RunReport(load, quality, views, tests)
