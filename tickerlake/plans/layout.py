"""A per-ticker read layout of the stored bars.

The table is bucketed by ticker and each bucket file is sorted by
(ticker, price_date): a read of one ticker opens the files of one bucket
(bucket pruning on an equality filter), and within a file that ticker's
bars are contiguous and in date order, so Parquet row-group statistics
skip the rest. Joins and windows keyed by ticker on two tables bucketed the
same way need no shuffle.

Bucket count is fixed when the table is written; size it so a bucket file
stays within a few hundred megabytes at the expected volume.

Loads add files to the same buckets and leave stored ones alone, so a ticker is
still read from one bucket, if from more files. :func:`compact_clustered_prices`
makes one sorted file per bucket again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.joins import new_rows
from tickerlake.schemas import BAR_COLUMNS, DAILY_PRICES
from tickerlake.session import shared_dir

DEFAULT_BUCKETS = 64


def write_clustered_prices(prices: DataFrame, table: str, location: str,
                           buckets: int = DEFAULT_BUCKETS, mode: str = "errorifexists") -> str:
    """Store ``prices`` as a bucketed, sorted Parquet table at ``location``; ``append`` adds to one."""
    (
        prices.select(*DAILY_PRICES.fieldNames())
        .repartition(buckets, "ticker")  # the buckets' own hash: one file each
        .write.format("parquet")
        .bucketBy(buckets, "ticker")
        .sortBy("ticker", "price_date")
        .option("path", location)
        .mode(mode)
        .saveAsTable(table)
    )
    return table


def read_clustered_prices(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*DAILY_PRICES.fieldNames())


def clustered_history(spark: SparkSession, table: str, ticker: str) -> DataFrame:
    """One ticker's bars from the clustered table, newest first."""
    return (
        read_clustered_prices(spark, table)
        .where(F.col("ticker") == F.lit(ticker))
        .orderBy(F.desc("price_date"))
    )


def load_clustered_prices(spark: SparkSession, batch: DataFrame, table: str, location: str, since: _dt.date,
                          ingested_at: _dt.datetime, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Append the batch's bars whose key the clustered table lacks; returns them.

    ``since`` is the earliest date that the batch can hold.
    """
    shared_dir(spark)
    fresh = new_rows(batch.select(*BAR_COLUMNS), read_clustered_prices(spark, table), since)
    fresh = fresh.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp")).checkpoint(eager=True)
    write_clustered_prices(fresh, table, location, buckets, mode="append")
    return fresh


def compact_clustered_prices(spark: SparkSession, table: str, location: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Rewrite the table at a new ``location`` with one file per bucket, then point it there.

    The old files stay, so queries that are reading them end well.
    """
    beside = table.rstrip("`") + "_compacted" + "`" * table.endswith("`")
    write_clustered_prices(read_clustered_prices(spark, table), beside, location, buckets)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"DROP TABLE {beside}")
    spark.catalog.refreshTable(table)
