"""Command line: ``python -m tickerlake <job> [options]``.

On a cluster, ship the package and submit this file:
``spark-submit --py-files tickerlake.zip tickerlake/__main__.py <job> [options]``.

Jobs:

* ``load``      register tracked tickers, append the new bars of the lookback
* ``backfill``  the same for every landed date
* ``quality``   evaluate the six rules, log the violations, print the counts
* ``publish``   (re)create the eight views and print their row counts; with
  ``--lasting`` they stay in the catalog for later applications
* ``repair``    replace stored bars that break a rule with sound landed ones
* ``nightly``   check, load, repair and check again; print what changed
* ``catch-up``  a load, check and mart refresh per month end from ``--since`` on
* ``pipeline``  load, quality, publish and the source tests in one application
* ``mart``      build the stored marts; with ``--tested`` from rows that pass the
  source tests, with ``--refresh`` only what a load changed, with ``--compact``
  by dropping replaced rows
* ``test``      run the source tests, print them and fail if one fails
* ``stream``    continuous load of files landing under ``--feed``

The warehouse root must be a folder every executor can reach; lineage cuts
go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.operators.contracts import raise_on_failures, source_tests
from tickerlake.plans import catch_up, incremental, ingestion, pipeline, publish, repair
from tickerlake.plans import quality as quality_job
from tickerlake.plans.tested_marts import build_tested_marts
from tickerlake.schemas import WATCHLIST
from tickerlake.session import build_session
from tickerlake.sinks.warehouse import open_warehouse
from tickerlake.sources.feed import scan_price_files
from tickerlake.streaming.ingest import start_price_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tickerlake", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["load", "backfill", "quality", "publish", "repair", "nightly", "catch-up",
                                   "pipeline", "mart", "test", "stream"])
    p.add_argument("--warehouse", required=True, help="root folder of the stored tables")
    p.add_argument("--database", default="tickerlake", help="catalog database of the stored tables")
    p.add_argument("--feed", help="landed vendor files (folder or glob)")
    p.add_argument("--feed-format", default="parquet", choices=["parquet", "csv", "json", "vendor"],
                   help="vendor: the vendor's own text files, whatever their headers (load and backfill)")
    p.add_argument("--arrivals", help="vendor files: Parquet table of file, ticker, fetched_at, source_file")
    p.add_argument("--catalog", default="in-memory", choices=["in-memory", "hive"],
                   help="hive: tables and views stay in the metastore that the session is configured for")
    p.add_argument("--lasting", action="store_true", help="publish: views for later applications")
    p.add_argument("--since", help="catch-up: first report date, YYYY-MM-DD")
    p.add_argument("--tested", action="store_true", help="mart: set rows aside that break a source test")
    p.add_argument("--strict", action="store_true", help="mart --tested: set nothing aside, fail on a failed test")
    p.add_argument("--compact", action="store_true", help="mart: store current rows anew, without computing them")
    p.add_argument("--watchlist", help="Parquet table of tracked tickers (ticker, name)")
    p.add_argument("--as-of", help="report date, YYYY-MM-DD (default: the session setting)")
    p.add_argument("--months", type=int, help="lookback in months (default: the session setting)")
    p.add_argument("--refresh", action="store_true", help="mart: refresh after a load instead of a full build")
    p.add_argument("--checkpoint", help="stream: checkpoint folder of the stream")
    p.add_argument("--once", action="store_true", help="stream: process what has landed, then stop")
    return p


def show_totals(inserted: DataFrame) -> None:
    """Print a load's totals; its counts per ticker are in the table load_report."""
    inserted.agg(F.count("*").alias("tickers"), F.sum("inserted").alias("bars_added")).show()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session("tickerlake-" + args.job, conf={"spark.sql.catalogImplementation": args.catalog})
    house = open_warehouse(spark, args.database, args.warehouse)
    as_of = settings.as_date(args.as_of) if args.as_of else settings.report_date(spark)
    months = args.months if args.months is not None else settings.lookback_months(spark)
    market = settings.market(spark)

    def feed():
        return scan_price_files(spark, args.feed, args.feed_format)

    def watchlist():
        return spark.read.schema(WATCHLIST).parquet(args.watchlist)

    if args.feed_format == "vendor" and args.job in ("load", "backfill"):
        arrivals = spark.read.parquet(args.arrivals) if args.arrivals else None
        show_totals(ingestion.load_vendor_files(spark, house, args.feed, watchlist(), as_of if args.job == "load" else None,
                                                months, market, arrivals).inserted)
    elif args.job == "load":
        show_totals(ingestion.run_ingestion(spark, house, feed(), watchlist(), as_of, months, market))
    elif args.job == "backfill":
        show_totals(ingestion.backfill_prices(spark, house, feed(), watchlist(), market))
    elif args.job == "quality":
        quality_job.run_quality_checks(spark, house, as_of).show(truncate=False)
    elif args.job == "publish":
        if args.lasting:
            names = publish.publish_lasting_views(spark, house, settings.as_date(args.as_of) if args.as_of else None)
            publish.view_row_counts(spark, names).show(truncate=False)
        else:
            publish.publish_all(spark, house, as_of).show(truncate=False)
    elif args.job == "repair":
        repair.repair_prices(spark, house, feed(), as_of).groupBy("repaired").count().show()
    elif args.job == "nightly":
        repair.run_nightly_quality(spark, house, feed(), watchlist(), as_of, months, market).groupBy(
            "check_name", "status").count().show(truncate=False)
    elif args.job == "catch-up":
        dates = catch_up.month_ends(settings.as_date(args.since), as_of)
        catch_up.catch_up_runs(spark, house, feed(), watchlist(), dates, months, market).show()
    elif args.job == "pipeline":
        pipeline.run_end_to_end(spark, house, feed(), watchlist(), as_of, months, market).quality.show()
    elif args.job == "mart":
        if args.refresh:
            if args.feed:
                ingestion.load_prices(spark, house, feed(), watchlist(), as_of, months, market)
            incremental.refresh_pending(spark, house, as_of)
        elif args.compact:
            incremental.compact_marts(spark, house)
        elif args.tested:
            build_tested_marts(spark, house, as_of, args.strict)
        else:
            incremental.build_mart(spark, house, as_of)
    elif args.job == "test":
        results = source_tests(house.read(spark, "daily_prices"), house.read(spark, "stocks")).cache()
        results.show(truncate=False)
        raise_on_failures(results)
    elif args.job == "stream":
        query = start_price_stream(spark, house, args.feed, watchlist(), as_of, months, args.checkpoint,
                                   args.feed_format, available_now=args.once)
        query.awaitTermination()


if __name__ == "__main__":
    main()
