"""Marts built only from source rows that pass the declared tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.contracts import (
    first_registered, prices_left_out, raise_on_failures, source_tests, stocks_left_out, with_required_columns,
)
from tickerlake.operators.marts import mart_stock_analytics, mart_ticker_summary
from tickerlake.plans.incremental import publish_marts
from tickerlake.sinks.warehouse import Warehouse


def build_tested_marts(spark: SparkSession, house: Warehouse, as_of: _dt.date, strict: bool = False) -> DataFrame:
    """Set offending rows aside, test what is left, then store both marts at once.

    The rows set aside are stored with the tests they break. ``strict`` sets
    nothing aside. When a test fails, the run fails, naming it, and the marts
    stored before stay. Returns the stored mart_stock_analytics.
    """
    prices, stocks = house.read(spark, "daily_prices"), house.read(spark, "stocks")
    aside = {}
    if not strict:
        aside = {"prices_left_out": prices_left_out(prices), "stocks_left_out": stocks_left_out(stocks)}
        prices, stocks = with_required_columns(prices, "daily_prices"), first_registered(stocks)
    raise_on_failures(source_tests(prices, stocks))
    publish_marts(spark, house, {**aside, "mart_stock_analytics": mart_stock_analytics(prices, stocks, as_of),
                                 "mart_ticker_summary": mart_ticker_summary(prices, stocks, as_of)})
    return house.read(spark, "mart_stock_analytics")
