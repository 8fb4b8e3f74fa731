"""The quality job: evaluate the rules, log every violation, report counts.

Violations never stop the job; the verdict is returned so that a caller
may. The stored bars are scanned once: the violations are appended to the
log (partitioned by run id) and the per-rule counts are read back from
this run's partition only.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import quality
from tickerlake.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_quality_log(spark: SparkSession, house: Warehouse, prices: DataFrame,
                       as_of: _dt.date, run_id: str | None = None) -> str:
    """Append this run's violations to the log; returns the run id."""
    run = run_id or new_run_id()
    violations = quality.quality_violations(prices, quality.default_rules(as_of))
    house.append(violations.withColumn("run_id", F.lit(run)), "data_quality_log")
    return run


def run_violations(spark: SparkSession, house: Warehouse, run_id: str) -> DataFrame:
    """The logged violations of one run (reads that run's partition only)."""
    return house.read(spark, "data_quality_log").where(F.col("run_id") == F.lit(run_id))


def run_quality_checks(spark: SparkSession, house: Warehouse, as_of: _dt.date,
                       run_id: str | None = None) -> DataFrame:
    """Check every stored bar, log the violations; returns the six-row summary."""
    rules = quality.default_rules(as_of)
    run = append_quality_log(spark, house, house.read(spark, "daily_prices"), as_of, run_id)
    summary = quality.summary_from_violations(run_violations(spark, house, run), rules)
    verdict = quality.quality_verdict(summary).first()
    if verdict["is_clean"]:
        log.info("quality run %s: no violations", run)
    else:
        log.warning("quality run %s: %d violations logged; the run goes on",
                    run, verdict["total_issues"])
    return summary
