"""The stored tables: external Parquet catalog tables under one root folder.

Loads append through the catalog (``insertInto``), which refreshes the
table's file listing, so views defined over ``spark.table(name)`` return
later inserts without being published again. Each table lives in its own
folder under the root, which must be shared by every executor.

Tables:

* ``stocks`` and ``daily_prices``: the two sources; daily_prices is
  partitioned by the month of the bar (``price_month``, hidden on read) so
  a load's insert-if-absent reads only the months its batch can hold;
* ``data_quality_log``: every violation of every run, partitioned by
  ``run_id`` so one run's rows are read back without scanning the others;
* ``mart_stock_analytics`` and ``mart_ticker_summary``: the stored marts,
  partitioned by generation: each refresh appends the rows it changes and
  rewrites none, each full build appends all rows;
* ``mart_changes``: which older mart rows a generation replaces. A generation
  counts only once it is named here, so both marts change at once and a build
  or refresh that stops shows nothing;
* ``mart_sources``: the data files of the two sources that a generation shows,
  so that the next refresh reads only what was added since;
* ``load_report``: per load and tracked ticker, the bars added and whether
  the vendor sent any;
* ``rejected_files``: landed files that were not loaded, and why;
* ``prices_left_out`` and ``stocks_left_out``: source rows that a mart build
  set aside, with the tests they break;
* ``month_versions``: months of daily_prices whose files were replaced (see
  :meth:`Warehouse.replace_months`);
* ``report_runs``: the dated runs of a catch-up.

Stored files are never changed or deleted: what replaces them is written
beside them first. Files that no table points to any more can be removed by
hand once no reader needs them. One job at a time may write to a warehouse.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import (
    DAILY_PRICES, LOAD_REPORT, MART_CHANGES, MART_SOURCES, MART_STOCK_ANALYTICS, MART_TICKER_SUMMARY,
    MONTH_VERSIONS, PRICES_LEFT_OUT, QUALITY_LOG, REJECTED_FILES, REPORT_RUNS, STOCKS, STOCKS_LEFT_OUT,
)

GENERATION = "generation"
PRICE_MONTH = "price_month"
MARTS = {"mart_stock_analytics": MART_STOCK_ANALYTICS, "mart_ticker_summary": MART_TICKER_SUMMARY}

# Table name -> (schema in stored column order, partition columns).
LAYOUTS: dict[str, tuple[T.StructType, list[str]]] = {
    "stocks": (STOCKS, []),
    "daily_prices": (
        T.StructType(DAILY_PRICES.fields + [T.StructField(PRICE_MONTH, T.DateType())]), [PRICE_MONTH]),
    "data_quality_log": (
        T.StructType([f for f in QUALITY_LOG.fields if f.name != "run_id"]
                     + [T.StructField("run_id", T.StringType())]),
        ["run_id"],
    ),
    **{name: (T.StructType(schema.fields + [T.StructField(GENERATION, T.LongType())]), [GENERATION])
       for name, schema in MARTS.items()},
    "mart_changes": (MART_CHANGES, []),
    "mart_sources": (MART_SOURCES, []),
    "load_report": (LOAD_REPORT, []),
    "rejected_files": (REJECTED_FILES, []),
    "prices_left_out": (PRICES_LEFT_OUT, [GENERATION]),
    "stocks_left_out": (STOCKS_LEFT_OUT, [GENERATION]),
    "month_versions": (MONTH_VERSIONS, []),
    "report_runs": (REPORT_RUNS, []),
}

# Storage columns derived from a row on append: the month partition of the
# bars lets a load read only the keys of the months its batch can hold.
DERIVED = {
    "daily_prices": {PRICE_MONTH: lambda: F.trunc(F.col("price_date"), "month")},
}

# Columns that rows are grouped by into files, where not by partition: a
# generation of the mart is one partition, however many rows it has.
GROUPED_BY = {name: ["ticker"] for name in MARTS}

# Columns a read returns, in their documented order (storage-only columns,
# such as the mart's generation, are left out).
PUBLIC_COLUMNS = {
    **{table: schema.fieldNames() for table, (schema, _) in LAYOUTS.items()},
    "daily_prices": DAILY_PRICES.fieldNames(),
    "data_quality_log": QUALITY_LOG.fieldNames(),
    **{name: schema.fieldNames() for name, schema in MARTS.items()},
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables live under ``root``."""

    database: str
    root: str

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The table as it is now, in the order of its declared schema."""
        if table in MARTS:
            return self.current_mart(spark, table, spark.table(self.name("mart_changes")))
        return spark.table(self.name(table)).select(*PUBLIC_COLUMNS[table])

    def current_mart(self, spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
        """A stored mart's rows as ``changes`` tell: those of finished generations that no later one replaces.

        The finished generations since the last full build, one per refresh,
        become a partition filter. Each ticker and generation then has one date
        from which its rows are replaced, so a row is compared once.
        """
        finished = {r[GENERATION]: r["full"] for r in changes.groupBy(GENERATION).agg(
            F.bool_or(F.col("ticker").isNull()).alias("full")).collect()}
        base = max((g for g, full in finished.items() if full), default=0)
        rows = spark.table(self.name(table)).where(F.col(GENERATION).isin([g for g in finished if g >= base]))
        if any(g > base for g in finished):
            partial = changes.where((F.col(GENERATION) > base) & F.col("ticker").isNotNull())
            built = partial.select("ticker", F.lit(None).cast("date").alias("since"), F.lit(base).cast("long").alias(GENERATION)).distinct()
            later = Window.partitionBy("ticker").orderBy(GENERATION).rowsBetween(1, Window.unboundedFollowing)
            start = F.coalesce("since", F.expr("DATE '0001-01-01'"))
            replaced = partial.unionByName(built).select("ticker", GENERATION, F.min(start).over(later).alias("_replaced_from"))
            stays = F.col("_replaced_from").isNull()
            if "price_date" in rows.columns:  # a summary is replaced whole
                stays = stays | (F.col("price_date") < F.col("_replaced_from"))
            rows = rows.join(replaced, on=["ticker", GENERATION], how="left").where(stays)
        return rows.select(*PUBLIC_COLUMNS[table])

    def read_prices_since(self, spark: SparkSession, since: _dt.date | None) -> DataFrame:
        """Stored bars dated on or after ``since`` (all when None).

        The month predicate prunes partitions, so only the folders of the
        months from ``since`` on are listed and read.
        """
        rows = spark.table(self.name("daily_prices"))
        if since is not None:
            rows = rows.where((F.col(PRICE_MONTH) >= F.trunc(F.lit(since), "month"))
                              & (F.col("price_date") >= F.lit(since)))
        return rows.select(*PUBLIC_COLUMNS["daily_prices"])

    def read_price_months(self, spark: SparkSession, months: list[_dt.date]) -> DataFrame:
        """Stored bars of the named months (first days)."""
        rows = spark.table(self.name("daily_prices")).where(F.col(PRICE_MONTH).isin(months))
        return rows.select(*PUBLIC_COLUMNS["daily_prices"])

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows, bound to the table's columns by name."""
        schema, partitions = LAYOUTS[table]
        derived = {k: make() for k, make in DERIVED.get(table, {}).items() if k not in rows.columns}
        ordered = rows.withColumns(derived).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if partitions:  # files follow the partitions, not the tasks that made the rows
            ordered = ordered.hint("rebalance", *GROUPED_BY.get(table, partitions))
        ordered.write.mode("append").insertInto(self.name(table))

    def replace_months(self, spark: SparkSession, rows: DataFrame, months: list[_dt.date]) -> None:
        """Let ``rows`` stand in for all stored bars of their ``months`` (first days).

        The new files are written to a folder of their own, then noted in
        ``month_versions``, then the table's months are pointed to them. Until
        the note is written the table is as it was; a job that stops later is
        completed when the warehouse is opened next.
        """
        version = time.time_ns() // 1000
        folder = os.path.join(self.root, "replaced_months", str(version))
        dated = rows.select(*DAILY_PRICES.fieldNames(), F.trunc("price_date", "month").alias(PRICE_MONTH))
        dated.hint("rebalance", PRICE_MONTH).write.partitionBy(PRICE_MONTH).parquet(folder)
        self.append(spark.range(1).select(F.explode(F.lit(months)).alias(PRICE_MONTH), F.lit(version).alias("version"),
                                          F.lit(os.path.relpath(folder, self.root)).alias("folder")), "month_versions")
        self.point_to_versions(spark)

    def point_to_versions(self, spark: SparkSession) -> None:
        """Point each replaced month of daily_prices to its newest files."""
        newest = self.read(spark, "month_versions").groupBy(PRICE_MONTH).agg(F.max_by("folder", "version").alias("folder"))
        for month, folder in newest.collect():  # one row per calendar month
            location = os.path.join(self.root, folder, f"{PRICE_MONTH}={month}")
            spark.sql(f"ALTER TABLE {self.name('daily_prices')} PARTITION ({PRICE_MONTH} = DATE '{month}') "
                      f"SET LOCATION '{location}'")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _exists(spark: SparkSession, location: str) -> bool:
    """Whether a folder exists, asked of its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def open_warehouse(spark: SparkSession, database: str, root: str) -> Warehouse:
    """Create (or attach to) the database and its tables under ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    house = Warehouse(database, root)
    for table, (schema, partitions) in LAYOUTS.items():
        partition = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {house.name(table)} ({_ddl(schema)}) USING parquet"
            f"{partition} LOCATION '{house.location(table)}'"
        )
        if partitions and _exists(spark, house.location(table)):
            spark.sql(f"ALTER TABLE {house.name(table)} RECOVER PARTITIONS")
    if _exists(spark, house.location("month_versions")):
        house.point_to_versions(spark)
    return house


def load_time() -> _dt.datetime:
    """One timestamp for every row a load stores; it carries its time zone."""
    return _dt.datetime.now(_dt.timezone.utc)
