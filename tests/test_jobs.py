"""Jobs that write: loads, restarts, the quality log, views, the stored mart,
the stream, the clustered layout and the database round trip. All inputs
are small rows built here."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from market import AS_OF, FETCH, bars, feed_bar, load, new_house, stored_bar
from tickerlake.operators import feed as feed_ops
from tickerlake.operators.marts import mart_stock_analytics
from tickerlake.plans import incremental, ingestion, layout, publish
from tickerlake.plans import quality as quality_job
from tickerlake.schemas import DAILY_PRICES, MART_STOCK_ANALYTICS, PRICE_FEED, WATCHLIST
from tickerlake.session import fresh_dir
from tickerlake.sinks.warehouse import load_time
from tickerlake.streaming.ingest import start_price_stream

def test_load_registers_appends_and_repeats_as_no_op(spark, tables):
    house = new_house(spark, tables)
    counts = {r.ticker: r.inserted for r in load(spark, house, tables).collect()}
    # BBB.XC is stored only with a trailing space, so it is registered;
    # AAA.XC gets the nine landed dates after its stored history that are
    # not stored (one has a stored NULL-close row) and the late bar dated
    # on the lookback start, 2026-06-30; none of the stored dates.
    assert counts == {"AAA.XC": 10, "BBB.XC": 70, "CCC.XC": 0}
    stocks = house.read(spark, "stocks")
    assert stocks.count() == 6
    assert stocks.where("ticker = 'AAA.XC'").count() == 2
    first = house.read(spark, "daily_prices").where("ticker = 'AAA.XC' AND price_date = '2026-09-01'").first()
    # Day 62 of the series: fetch 1 (close 20 + 62) arrived before fetch 4 (99).
    assert first.close == Decimal("82.0000")
    again = {r.ticker: r.inserted for r in load(spark, house, tables).collect()}
    assert again == {"AAA.XC": 0, "BBB.XC": 0, "CCC.XC": 0}
    assert house.read(spark, "stocks").count() == 6


def test_resume_after_partial_commit_ends_as_one_clean_run(spark, tables):
    clean = new_house(spark, tables)
    load(spark, clean, tables)
    stopped = new_house(spark, tables)
    # A load that stopped after registering stocks and committing one ticker.
    ingestion.insert_stocks(spark, stopped, tables["watchlist"], "NMX")
    batch = feed_ops.prepare_price_batch(tables["price_feed"], tables["watchlist"], AS_OF, 6)
    ingestion.insert_prices(spark, stopped, batch.where("ticker = 'BBB.XC'"), None)
    counts = {r.ticker: r.inserted for r in load(spark, stopped, tables).collect()}
    assert counts == {"AAA.XC": 10, "BBB.XC": 0, "CCC.XC": 0}
    assert bars(spark, stopped) == bars(spark, clean)
    keys = stopped.read(spark, "daily_prices").groupBy("ticker", "price_date").count()
    assert keys.where("count > 1").count() == 0 and keys.count() == len(bars(spark, clean))
    assert stopped.read(spark, "stocks").count() == clean.read(spark, "stocks").count()


def test_backfill_takes_every_landed_date(spark, tables):
    house = new_house(spark, tables)
    # A bar from before the lookback, which a daily load leaves out.
    old = spark.createDataFrame([feed_bar(6, "AAA.XC", FETCH, dt.date(2025, 1, 2), 3.0)], PRICE_FEED)
    counts = {r.ticker: r.inserted for r in ingestion.backfill_prices(
        spark, house, tables["price_feed"].unionByName(old), tables["watchlist"], "NMX").collect()}
    assert counts == {"AAA.XC": 11, "BBB.XC": 70, "CCC.XC": 0}


def test_quality_log_appends_every_run(spark, tables):
    house = new_house(spark, tables, names=("daily_prices",))
    summary = quality_job.run_quality_checks(spark, house, AS_OF)
    assert {r.check_name: r.issues for r in summary.collect()}["null_close"] == 1
    quality_job.append_quality_log(spark, house, house.read(spark, "daily_prices"), AS_OF)
    log = house.read(spark, "data_quality_log")
    assert log.count() == 2 and log.select("run_id").distinct().count() == 2


def test_views_follow_later_inserts(spark, tables):
    house = new_house(spark, tables)
    publish.publish_views(spark, house, AS_OF)
    before = spark.table("moving_averages").count()
    load(spark, house, tables)
    assert spark.table("moving_averages").count() == before + 80
    counts = {r.view_name: r.row_count for r in publish.view_row_counts(spark, publish.ALL_VIEWS).collect()}
    assert counts["stg_stocks"] == 6 and counts["ticker_summary"] == 3


def test_incremental_refresh_equals_full_rebuild(spark, tables):
    house = new_house(spark, tables)
    incremental.build_mart(spark, house, AS_OF)
    raw = spark.table(house.name("mart_stock_analytics"))
    before = set(raw.inputFiles())
    report = ingestion.load_prices(spark, house, tables["price_feed"], tables["watchlist"], AS_OF, 6, "NMX")
    touched = incremental.refresh_mart(spark, house, report.new_prices, report.new_stocks, AS_OF)
    # CCC.XC has no bars but a new stocks row.
    assert sorted(r.ticker for r in touched.collect()) == ["AAA.XC", "BBB.XC", "CCC.XC"]
    stored = house.read(spark, "mart_stock_analytics")
    rebuilt = mart_stock_analytics(house.read(spark, "daily_prices"), house.read(spark, "stocks"), AS_OF)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rebuilt.collect()))
    assert stored.columns == MART_STOCK_ANALYTICS.fieldNames()
    # Files written before stay, and the new ones hold touched tickers only.
    files = set(spark.table(house.name("mart_stock_analytics")).inputFiles())
    assert before < files
    written = spark.read.parquet(*(files - before)).select("ticker").distinct()
    assert sorted(r.ticker for r in written.collect()) == ["AAA.XC", "BBB.XC"]


def test_refresh_that_stops_half_way_shows_nothing_and_can_be_repeated(spark, tables, monkeypatch):
    def mart():
        return sorted(map(tuple, house.read(spark, "mart_stock_analytics").collect()), key=repr)

    house = new_house(spark, tables)
    incremental.build_mart(spark, house, AS_OF)
    before = mart()
    load(spark, house, tables)
    append = type(house).append

    def stop_at_changes(self, rows, table):
        if table == "mart_changes":
            raise RuntimeError("stopped")
        append(self, rows, table)

    with monkeypatch.context() as patch:
        patch.setattr(type(house), "append", stop_at_changes)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh_pending(spark, house, AS_OF)
    assert mart() == before
    incremental.refresh_pending(spark, house, AS_OF)
    refreshed = mart()
    incremental.build_mart(spark, house, AS_OF)
    assert refreshed == mart() and refreshed != before


def test_stream_stores_each_key_once_across_restarts(spark, tables):
    house = new_house(spark, tables, names=("daily_prices",))
    landing = fresh_dir(spark, "test-landing")
    checkpoint = fresh_dir(spark, "test-checkpoint")
    feed = tables["price_feed"]
    early = feed.where(F.col("fetched_at") <= F.lit(FETCH))
    late = feed.where(F.col("fetched_at") > F.lit(FETCH))
    for i, drop in enumerate([early, late, late.limit(0)]):
        drop.write.parquet(os.path.join(landing, f"drop-{i}"))
        start_price_stream(spark, house, os.path.join(landing, "*"), tables["watchlist"], AS_OF, 6,
                           checkpoint, available_now=True).awaitTermination()
    batch_house = new_house(spark, tables, names=("daily_prices",))
    batch = feed_ops.prepare_price_batch(feed, tables["watchlist"], AS_OF, 6)
    ingestion.insert_prices(spark, batch_house, batch, None)
    assert bars(spark, house) == bars(spark, batch_house)


def test_clustered_layout_round_trip(spark, tables):
    root = fresh_dir(spark, "test-clustered")
    name = f"clustered_{uuid.uuid4().hex[:8]}"
    layout.write_clustered_prices(tables["daily_prices"], name, os.path.join(root, name), buckets=4)
    back = layout.read_clustered_prices(spark, name)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tables["daily_prices"].collect()))
    history = layout.clustered_history(spark, name, "AAA.XC").collect()
    assert [r.price_date for r in history] == sorted((r.price_date for r in history), reverse=True)
    plan = back.groupBy("ticker").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_refresh_of_a_late_bar_recomputes_only_the_tail(spark, tables):
    days = [dt.date(2026, 7, 1) + dt.timedelta(days=i) for i in range(100)]
    # Two stocks rows for AAA.XC give two mart rows per day; day 70 is missing.
    stored = [stored_bar("AAA.XC", d, f"{10 + (i * 7) % 13}.2500") for i, d in enumerate(days) if i != 70]
    feed = [feed_bar(9, "AAA.XC", FETCH, days[70], 42.0)]
    local = dict(tables)
    local["daily_prices"] = spark.createDataFrame(stored, DAILY_PRICES)
    local["price_feed"] = spark.createDataFrame(feed, PRICE_FEED)
    local["watchlist"] = spark.createDataFrame([("AAA.XC", "Alpha")], WATCHLIST)
    house = new_house(spark, local)
    incremental.build_mart(spark, house, AS_OF)
    report = ingestion.load_prices(spark, house, local["price_feed"], local["watchlist"], AS_OF, 6, "NMX")
    starts = incremental.change_starts(report.new_prices, report.new_stocks, AS_OF)
    assert [tuple(r) for r in starts.collect()] == [("AAA.XC", days[70])]
    context = incremental.context_starts(spark.table(house.name("mart_stock_analytics")), starts)
    # 49 rows at two rows per day reach back 25 days.
    assert [tuple(r) for r in context.collect()] == [("AAA.XC", days[45])]
    incremental.refresh_mart(spark, house, report.new_prices, report.new_stocks, AS_OF)
    stored_mart = house.read(spark, "mart_stock_analytics")
    rebuilt = mart_stock_analytics(house.read(spark, "daily_prices"), house.read(spark, "stocks"), AS_OF)
    assert sorted(map(tuple, stored_mart.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)


def test_pending_refresh_equals_rebuild_whatever_was_loaded_before(spark, tables):
    def mart(house):
        return sorted(map(tuple, house.read(spark, "mart_stock_analytics").collect()), key=repr)

    house = new_house(spark, tables)
    earlier = dt.date(2026, 8, 15)
    incremental.build_mart(spark, house, earlier)
    load(spark, house, tables)  # stops before its refresh
    incremental.build_mart(spark, house, earlier)
    load(spark, house, tables)
    incremental.refresh_pending(spark, house, AS_OF)
    refreshed = mart(house)
    incremental.build_mart(spark, house, AS_OF)
    assert refreshed == mart(house)


def test_load_report_names_every_tracked_ticker(spark, tables):
    house = new_house(spark, tables)
    load(spark, house, tables)
    rows = {r.ticker: (r.inserted > 0, r.landed) for r in house.read(spark, "load_report").collect()}
    assert rows == {"AAA.XC": (True, True), "BBB.XC": (True, True), "CCC.XC": (False, False)}


def test_load_time_is_an_instant_in_any_time_zone(spark):
    stamp = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    assert spark.range(1).select(F.unix_seconds(F.lit(stamp).cast("timestamp"))).first()[0] == int(stamp.timestamp())
    assert load_time().tzinfo is not None
