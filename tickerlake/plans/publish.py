"""Named views over the stored tables.

Session views are defined over ``spark.table(...)`` of the stored catalog
tables, so each read plans against the table's current files: a later
insert into daily_prices or stocks shows up without publishing again. No
price is read to publish a view.

Lasting views (:func:`publish_lasting_views`) are SQL text in the session's
catalog. They outlive the application where the catalog does, as a Hive
metastore does, and any later application reads them by name.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import indicators, marts, staging, summaries
from tickerlake.plans.view_sql import view_statements
from tickerlake.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_VIEWS = ["moving_averages", "daily_returns", "volatility", "ticker_summary"]
MART_VIEWS = ["stg_daily_prices", "stg_stocks", "mart_stock_analytics", "mart_ticker_summary"]
ALL_VIEWS = RAW_VIEWS + MART_VIEWS


def view_definitions(prices: DataFrame, stocks: DataFrame, as_of: _dt.date) -> dict[str, DataFrame]:
    """The eight relations, by view name."""
    return {
        "moving_averages": indicators.moving_averages(prices),
        "daily_returns": indicators.daily_returns(prices),
        "volatility": indicators.volatility(prices),
        "ticker_summary": summaries.ticker_summary(prices),
        "stg_daily_prices": staging.stg_daily_prices(prices, as_of),
        "stg_stocks": staging.stg_stocks(stocks),
        "mart_stock_analytics": marts.mart_stock_analytics(prices, stocks, as_of),
        "mart_ticker_summary": marts.mart_ticker_summary(prices, stocks, as_of),
    }


def publish_views(spark: SparkSession, house: Warehouse, as_of: _dt.date,
                  names: list[str] = ALL_VIEWS) -> list[str]:
    """Create or replace the named views; returns their names."""
    defs = view_definitions(house.read(spark, "daily_prices"), house.read(spark, "stocks"), as_of)
    for name in names:
        defs[name].createOrReplaceTempView(name)
    return list(names)


def lasting_database(house: Warehouse) -> str:
    """The database of the lasting views; the stored marts have the same names in the warehouse's own."""
    return f"{house.database}_views"


def publish_lasting_views(spark: SparkSession, house: Warehouse, as_of: _dt.date | None = None) -> list[str]:
    """Create or replace the eight views in the session's catalog; returns their full names.

    Without ``as_of`` each read takes its own day as the report date.
    """
    if spark.conf.get("spark.sql.catalogImplementation") != "hive":
        log.warning("the session's catalog ends with the application, and the published views with it")
    database = lasting_database(house)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    statements = view_statements(house.name("daily_prices"), house.name("stocks"), as_of)
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {statement}")
    return [f"{database}.{name}" for name in statements]


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, row_count), each counted by reading through the view."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name.split(".")[-1]).alias("view_name"), F.col("row_count").cast("bigint"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def run_transforms(spark: SparkSession, house: Warehouse, as_of: _dt.date) -> DataFrame:
    """Publish the four raw-layer views; returns their row counts."""
    return view_row_counts(spark, publish_views(spark, house, as_of, RAW_VIEWS))


def refresh_marts(spark: SparkSession, house: Warehouse, as_of: _dt.date) -> DataFrame:
    """Publish the staging and mart views; returns their row counts."""
    return view_row_counts(spark, publish_views(spark, house, as_of, MART_VIEWS))


def publish_all(spark: SparkSession, house: Warehouse, as_of: _dt.date) -> DataFrame:
    """Publish all eight views; returns their row counts."""
    return view_row_counts(spark, publish_views(spark, house, as_of, ALL_VIEWS))
