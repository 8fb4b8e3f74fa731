"""Declared data tests on the stored sources, and a composite-key audit.

Parquet enforces neither NOT NULL nor keys, so these tests state them. Each
returns a small DataFrame; the caller decides whether to fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that must never be NULL, per source table.
NOT_NULL_COLUMNS = {
    "daily_prices": ["ticker", "price_date", "close"],
    "stocks": ["ticker"],
}


class SourceTestFailure(RuntimeError):
    """At least one declared source test found failing rows."""


def not_null_counts(relation: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, failures, passed), one scan for all columns."""
    counts = relation.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_contract(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    return not_null_counts(prices, "daily_prices", NOT_NULL_COLUMNS["daily_prices"]).unionByName(
        not_null_counts(stocks, "stocks", NOT_NULL_COLUMNS["stocks"])
    )


def unique_contract(relation: DataFrame, column: str = "ticker") -> DataFrame:
    """Every non-NULL value stored more than once, with its row count."""
    return (
        relation.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def primary_key_contract(prices: DataFrame, keys: tuple[str, ...] = ("ticker", "price_date")) -> DataFrame:
    """Every composite key held by more than one row; NULLs group together."""
    return (
        prices.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def source_tests(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Four not-null tests and the uniqueness test of stocks.ticker.

    For the unique test, failures is the number of distinct values stored
    more than once.
    """
    not_null = not_null_contract(prices, stocks).select(
        "table_name", "column_name", F.lit("not_null").alias("test_name"), "failures", "passed")
    repeated = unique_contract(stocks, "ticker").agg(F.count(F.lit(1)).alias("failures"))
    unique = repeated.select(
        F.lit("stocks").alias("table_name"), F.lit("ticker").alias("column_name"),
        F.lit("unique").alias("test_name"), F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
    return not_null.unionByName(unique)


def broken_not_null_tests(table_name: str) -> Column:
    """The not-null tests that a row of a source table breaks, comma-joined; empty if none."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"not_null({table_name}.{c})"))
                              for c in NOT_NULL_COLUMNS[table_name]])


def with_required_columns(relation: DataFrame, table_name: str) -> DataFrame:
    """The rows that break no not-null test."""
    return relation.dropna(subset=NOT_NULL_COLUMNS[table_name])


def prices_left_out(prices: DataFrame) -> DataFrame:
    """Stored bars that break a test, with ``broken_tests``."""
    return prices.withColumn("broken_tests", broken_not_null_tests("daily_prices")).where("broken_tests <> ''")


def first_registered(stocks: DataFrame) -> DataFrame:
    """One row per ticker: the first by created_at, then name, then market, NULLs last."""
    order = F.struct(*[part for c in ("created_at", "name", "market") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    first = stocks.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min(order).alias("first"))
    return first.select("ticker", *[F.col(f"first.{c}").alias(c) for c in ("name", "market", "created_at")])


def stocks_left_out(stocks: DataFrame) -> DataFrame:
    """All stocks rows but the first registered of each ticker, with ``broken_tests``."""
    columns = ["ticker", "name", "market", "created_at"]
    return stocks.select(*columns).exceptAll(first_registered(stocks)).withColumn(
        "broken_tests", F.when(F.col("ticker").isNull(), "not_null(stocks.ticker)").otherwise("unique(stocks.ticker)"))


def raise_on_failures(results: DataFrame) -> None:
    """Fail the run when any test result has ``passed`` false.

    Only the failing test rows (at most one per declared test) reach the
    driver.
    """
    failing = results.where(~F.col("passed")).collect()
    if failing:
        described = ", ".join(
            f"{r['test_name']}({r['table_name']}.{r['column_name']}): {r['failures']}" for r in failing
        )
        raise SourceTestFailure(f"source tests failed: {described}")
