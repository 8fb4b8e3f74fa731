"""Stored tables: read with declared schemas, or attach as catalog tables.

A snapshot folder holds one Parquet table per name
(``<folder>/<name>.parquet``). Stored tables that later loads append to are
external catalog tables over a location, so views defined over them see
every later insert without being published again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake.schemas import DAILY_PRICES, STOCKS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table of a snapshot folder, bound by column name."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Full scans of the two stored sources, daily_prices and stocks."""
    prices = spark.read.schema(DAILY_PRICES).parquet(table_path(data_dir, "daily_prices"))
    stocks = spark.read.schema(STOCKS).parquet(table_path(data_dir, "stocks"))
    return prices, stocks
