"""Jobs that replace stored rows: repairs, tested marts, catch-up runs, lasting views."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from market import AS_OF, BAR_VALUES, FETCH, STAMP, bars, feed_bar, load, new_house, stored_bar
from tickerlake.operators.contracts import SourceTestFailure
from tickerlake.operators.marts import mart_stock_analytics, mart_ticker_summary
from tickerlake.operators.quality import default_rules
from tickerlake.operators.repairs import first_sound_bars
from tickerlake.plans import catch_up, incremental, publish, repair
from tickerlake.plans.ingestion import run_ingestion
from tickerlake.plans.tested_marts import build_tested_marts
from tickerlake.schemas import DAILY_PRICES, PRICE_FEED, STOCKS, WATCHLIST
from tickerlake.sinks.warehouse import Warehouse, open_warehouse

DAY = dt.date(2026, 8, 3)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture()
def broken(spark, tables):
    """Stored bars of two months, some of them broken, and landed bars that can repair one."""
    later = DAY + dt.timedelta(days=40)
    stored = [stored_bar("AAA.XC", DAY, "5.0000"), stored_bar("AAA.XC", DAY + dt.timedelta(days=1), None),
              stored_bar("AAA.XC", later, "6.0000"), stored_bar("BBB.XC", later, "-1.0000", volume=-5)]
    landed = [feed_bar(1, "AAA.XC", FETCH, DAY + dt.timedelta(days=1), -3.0),
              feed_bar(2, "AAA.XC", FETCH + dt.timedelta(days=1), DAY + dt.timedelta(days=1), 7.0, adj=3.5),
              feed_bar(3, "AAA.XC", FETCH + dt.timedelta(days=2), DAY + dt.timedelta(days=1), 8.0),
              feed_bar(2, "AAA.XC", FETCH, DAY, 99.0), feed_bar(4, "bbb.xc", FETCH, later, 2.0)]
    return {**tables, "daily_prices": spark.createDataFrame(stored, DAILY_PRICES),
            "price_feed": spark.createDataFrame(landed, PRICE_FEED)}


def test_only_broken_bars_with_a_sound_landed_one_change(spark, broken):
    house = new_house(spark, broken)
    before = house.read(spark, "daily_prices").collect()
    outcome = {r.ticker: r for r in repair.repair_prices(spark, house, broken["price_feed"], AS_OF).collect()}
    assert outcome["AAA.XC"].repaired and outcome["AAA.XC"].close == Decimal("3.5000")
    assert outcome["AAA.XC"].high == Decimal("4.0000") and outcome["AAA.XC"].volume == 1000
    assert not outcome["BBB.XC"].repaired and outcome["BBB.XC"].close == Decimal("-1.0000")
    after = house.read(spark, "daily_prices").collect()
    assert len(after) == len(before)
    changed = set(after) - set(before)
    assert [(r.ticker, r.price_date, r.close, r.ingested_at) for r in changed] == [
        ("AAA.XC", DAY + dt.timedelta(days=1), Decimal("3.5000"), STAMP)]
    # The month without a repair keeps its files, and the next run finds only what could not be repaired.
    moved = [f for f in spark.table(house.name("daily_prices")).inputFiles() if "replaced_months" in f]
    assert moved and all("price_month=2026-08-01" in f for f in moved)
    assert [r.ticker for r in repair.repair_prices(spark, house, broken["price_feed"], AS_OF).collect()] == ["BBB.XC"]


def test_repair_types_each_price_once_and_reads_a_month_once(spark, broken, monkeypatch):
    day = DAY + dt.timedelta(days=1)
    # Made up for the test: a stored bar twice, bars without key or price, and a landed row twice.
    stored = [stored_bar("AAA.XC", day, None), stored_bar(None, day, None), stored_bar("AAA.XC", None, None), stored_bar("CCC.XC", DAY, "-2.0000")]
    landed = [feed_bar(2, "AAA.XC", FETCH + dt.timedelta(days=1), day, 7.0, adj=3.5), feed_bar(5, None, FETCH, day, 1.0),
              feed_bar(6, "CCC.XC", FETCH, DAY, -4.0)]
    feed = broken["price_feed"].unionByName(spark.createDataFrame(landed, PRICE_FEED)).localCheckpoint()
    sound = first_sound_bars(feed, default_rules(AS_OF))
    assert sound._jdf.queryExecution().optimizedPlan().toString().count("as decimal(12,4)") == 4
    assert {(r.ticker, r.price_date, r.close) for r in sound.collect()} == {
        ("AAA.XC", DAY, Decimal("99.0000")), ("AAA.XC", day, Decimal("3.5000")), (None, day, Decimal("1.0000")),
        ("bbb.xc", DAY + dt.timedelta(days=40), Decimal("2.0000"))}

    house = new_house(spark, {**broken, "daily_prices": broken["daily_prices"].unionByName(spark.createDataFrame(stored, DAILY_PRICES))})
    before = house.read(spark, "daily_prices").collect()
    plans, replace = [], Warehouse.replace_months

    def planned(self, session, frame, *rest):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        replace(self, session, frame, *rest)

    monkeypatch.setattr(Warehouse, "replace_months", planned)
    repair.repair_prices(spark, house, feed, AS_OF)
    assert len(plans) == 1 and "Join" not in plans[0] and plans[0].count("Relation") == 1
    fixed = {"open": Decimal("3.5000"), "high": Decimal("4.0000"), "low": Decimal("3.0000"), "close": Decimal("3.5000"), "volume": 1000}
    expected = [{**r.asDict(), **fixed} if (r.ticker, r.price_date) == ("AAA.XC", day) else r.asDict() for r in before]
    assert sorted(map(repr, expected)) == sorted(repr(r.asDict()) for r in house.read(spark, "daily_prices").collect())


def test_repaired_months_take_later_loads_and_are_found_by_another_application(spark, broken):
    house = new_house(spark, broken)
    repair.repair_prices(spark, house, broken["price_feed"], AS_OF)
    feed = spark.createDataFrame([feed_bar(7, "AAA.XC", FETCH, DAY + dt.timedelta(days=2), 9.0)], PRICE_FEED)
    load(spark, house, {**broken, "price_feed": feed})
    current = rows(house.read(spark, "daily_prices"))
    assert len(current) == 5
    # Another catalog over the same folder, as a new application has it.
    assert rows(open_warehouse(spark, house.database + "_again", house.root).read(spark, "daily_prices")) == current


def test_a_repair_that_stops_half_way_leaves_the_table_as_it_was(spark, broken, monkeypatch):
    house = new_house(spark, broken)
    before = rows(house.read(spark, "daily_prices"))
    append = Warehouse.append

    def stop(self, frame, table):
        if table == "month_versions":
            raise RuntimeError("stopped")
        append(self, frame, table)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            repair.repair_prices(spark, house, broken["price_feed"], AS_OF)
    assert rows(house.read(spark, "daily_prices")) == before
    again = open_warehouse(spark, house.database + "_again", house.root)
    assert rows(again.read(spark, "daily_prices")) == before


def test_nightly_report_tells_new_standing_and_resolved_violations_apart(spark, broken):
    house = new_house(spark, broken)
    # A landed bar without any price is loaded and can't be repaired.
    blank = feed_bar(9, "CCC.XC", FETCH, DAY, float("nan"))
    feed = broken["price_feed"].unionByName(spark.createDataFrame([blank], PRICE_FEED))
    changes = repair.run_nightly_quality(spark, house, feed, broken["watchlist"], AS_OF, 6, "NMX")
    found = {(r.ticker, r.check_name): r.status for r in changes.collect()}
    assert found == {("AAA.XC", "null_close"): "resolved", ("BBB.XC", "negative_price"): "standing",
                     ("BBB.XC", "negative_volume"): "standing", ("CCC.XC", "null_close"): "new"}
    assert house.read(spark, "data_quality_log").select("run_id").distinct().count() == 2


def test_refresh_follows_repairs_repeated_stocks_and_an_earlier_report_date(spark, broken):
    house = new_house(spark, broken)
    incremental.build_mart(spark, house, AS_OF)
    repair.repair_prices(spark, house, broken["price_feed"], AS_OF)
    house.append(house.read(spark, "stocks").where("name = 'Alpha'"), "stocks")
    for as_of in (AS_OF, DAY, AS_OF):
        incremental.refresh_pending(spark, house, as_of)
        prices, stocks = house.read(spark, "daily_prices"), house.read(spark, "stocks")
        assert rows(house.read(spark, "mart_stock_analytics")) == rows(mart_stock_analytics(prices, stocks, as_of))
        assert rows(house.read(spark, "mart_ticker_summary")) == rows(mart_ticker_summary(prices, stocks, as_of))
    assert incremental.refresh_pending(spark, house, AS_OF).count() == 0
    current = rows(house.read(spark, "mart_stock_analytics"))
    incremental.compact_marts(spark, house)
    compacted = house.read(spark, "mart_stock_analytics")
    assert rows(compacted) == current
    assert "Join" not in compacted._jdf.queryExecution().optimizedPlan().toString()


def test_marts_are_built_from_rows_that_pass_the_tests(spark, tables):
    extra = [(None, DAY, None, None, None, None, None, STAMP)]
    prices = tables["daily_prices"].unionByName(spark.createDataFrame(extra, DAILY_PRICES))
    stocks = [("AAA.XC", "B", "NMX", STAMP), ("AAA.XC", "A", None, STAMP), ("AAA.XC", "A", "NMX", STAMP),
              ("AAA.XC", "A", "NMX", STAMP), ("AAA.XC", "0", "NMX", None), (None, "x", None, None)]
    house = new_house(spark, {**tables, "daily_prices": prices, "stocks": spark.createDataFrame(stocks, STOCKS)})
    incremental.build_mart(spark, house, AS_OF)
    before = rows(house.read(spark, "mart_stock_analytics"))
    with pytest.raises(SourceTestFailure, match=r"not_null\(daily_prices.close\).*unique\(stocks.ticker\)"):
        build_tested_marts(spark, house, AS_OF, strict=True)
    assert rows(house.read(spark, "mart_stock_analytics")) == before
    mart = build_tested_marts(spark, house, AS_OF)
    kept = spark.createDataFrame([("AAA.XC", "A", "NMX", STAMP)], STOCKS)
    assert rows(mart) == rows(mart_stock_analytics(prices, kept, AS_OF))
    assert rows(house.read(spark, "mart_ticker_summary")) == rows(mart_ticker_summary(prices, kept, AS_OF))
    aside = house.read(spark, "prices_left_out").groupBy("broken_tests").count().collect()
    assert {r.broken_tests: r["count"] for r in aside} == {
        "not_null(daily_prices.close)": 1, "not_null(daily_prices.ticker),not_null(daily_prices.close)": 1}
    aside = house.read(spark, "stocks_left_out")
    assert aside.count() == 5 and aside.where("broken_tests = 'unique(stocks.ticker)'").count() == 4


def test_catch_up_runs_resume_and_leave_the_mart_of_each_date(spark, tables, monkeypatch):
    dates = catch_up.month_ends(dt.date(2026, 10, 31), dt.date(2026, 12, 31))
    assert dates == [dt.date(2026, 10, 31), dt.date(2026, 11, 30), dt.date(2026, 12, 31)]
    early = tables["price_feed"].where("ticker = 'BBB.XC'").withColumn("fetched_at", F.expr("TIMESTAMP '2026-10-31 23:59:59'"))
    feed = tables["price_feed"].where("ticker <> 'BBB.XC'").unionByName(early)
    house = new_house(spark, tables)

    def run():
        return {str(r.as_of): (r.inserted, r.mart_rows) for r in
                catch_up.catch_up_runs(spark, house, feed, tables["watchlist"], dates, 6, "NMX").collect()}

    # The second run stops after its load; the job is then started again.
    refresh = catch_up.refresh_pending
    with monkeypatch.context() as patch:
        patch.setattr(catch_up, "refresh_pending", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    patched = []

    def checked(spark, house, as_of):
        refresh(spark, house, as_of)
        rebuilt = mart_stock_analytics(house.read(spark, "daily_prices"), house.read(spark, "stocks"), as_of)
        patched.append(rows(house.read(spark, "mart_stock_analytics")) == rows(rebuilt))

    with monkeypatch.context() as patch:
        patch.setattr(catch_up, "refresh_pending", checked)
        outcome = run()
    assert patched == [True, True]
    assert {day: inserted for day, (inserted, _) in outcome.items()} == {
        "2026-10-31": 70, "2026-11-30": 0, "2026-12-31": 10}
    assert run() == outcome


def test_catch_up_reads_the_feed_once_and_loads_what_each_date_had(spark, tables):
    dates = catch_up.month_ends(dt.date(2026, 10, 31), dt.date(2026, 12, 31))
    october, november = dt.datetime(2026, 10, 5), dt.datetime(2026, 11, 5)
    old, day = dt.date(2025, 1, 2), dt.date(2026, 9, 20)
    # Made up for the test: a repeated row, later prices, an old bar alone, and rows without date, ticker or fetch time.
    odd = [feed_bar(11, "BBB.XC", october, day, 1.0), feed_bar(11, "BBB.XC", october, day, 1.0),
           feed_bar(12, "BBB.XC", november, day, 2.0), feed_bar(12, "AAA.XC", november, day, 3.0),
           feed_bar(13, "CCC.XC", november, old, 4.0), (14, "x.csv", 1, "DDD.XC", october, None, *[5.0] * 6),
           (15, "y.csv", 1, None, october, day.isoformat(), *[6.0] * 6), (16, "z.csv", 1, "EEE.XC", None, day.isoformat(), *[7.0] * 6)]
    feed = tables["price_feed"].unionByName(spark.createDataFrame(odd, PRICE_FEED)).coalesce(1).localCheckpoint()
    watchlist = spark.createDataFrame([(t, t) for t in ("AAA.XC", "BBB.XC", "BBB.XC", "CCC.XC", "DDD.XC", "EEE.XC", None)], WATCHLIST)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    house, other = new_house(spark, tables), new_house(spark, tables)
    runs = catch_up.catch_up_runs(spark, house, feed.mapInArrow(counted, feed.schema), watchlist, dates, 6, "NMX").collect()
    # Once for the first arrivals and once for the tickers that landed, however many dates were missed.
    assert 0 < seen.value <= 2 * feed.count()
    for as_of in dates:
        before = other.read(spark, "daily_prices").count()
        run_ingestion(spark, other, catch_up.landed_by(feed, as_of), watchlist, as_of, 6, "NMX")
        assert [r.inserted for r in runs if r.as_of == as_of] == [other.read(spark, "daily_prices").count() - before]
    assert bars(spark, house) == bars(spark, other)
    reports = [h.read(spark, "load_report").orderBy("loaded_at", "ticker").drop("loaded_at").collect() for h in (house, other)]
    assert reports[0] == reports[1]


def test_lasting_views_equal_the_operators_and_follow_loads(spark, tables):
    house = new_house(spark, tables)
    names = publish.publish_lasting_views(spark, house, AS_OF)
    assert publish.publish_lasting_views(spark, house, AS_OF) == names
    load(spark, house, tables)
    wanted = publish.view_definitions(house.read(spark, "daily_prices"), house.read(spark, "stocks"), AS_OF)
    for name in names:
        view, expected = spark.table(name), wanted[name.split(".")[-1]]
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert rows(view) == rows(expected), name


def test_a_view_without_a_fixed_report_date_takes_the_day_of_the_read(spark, tables):
    today = dt.date.today()
    stored = [stored_bar("AAA.XC", today, "1.0000"), stored_bar("AAA.XC", today + dt.timedelta(days=3), "2.0000")]
    house = new_house(spark, {**tables, "daily_prices": spark.createDataFrame(stored, DAILY_PRICES)})
    publish.publish_lasting_views(spark, house)
    view = spark.table(f"{publish.lasting_database(house)}.stg_daily_prices")
    assert [r.price_date for r in view.collect()] == [today]
    assert spark.table(f"{publish.lasting_database(house)}.moving_averages").select(*BAR_VALUES[:2]).count() == 2


def test_a_refresh_compares_whole_tables_only_without_a_usable_note(spark, tables, monkeypatch):
    def unexpected(*_):
        raise AssertionError("the whole mart was compared")

    house = new_house(spark, tables)
    incremental.build_mart(spark, house, dt.date(2026, 7, 20))
    load(spark, house, tables)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "pending_starts", unexpected)
        for as_of in (dt.date(2026, 8, 20), AS_OF):
            incremental.refresh_pending(spark, house, as_of)
            prices, stocks = house.read(spark, "daily_prices"), house.read(spark, "stocks")
            assert rows(house.read(spark, "mart_stock_analytics")) == rows(mart_stock_analytics(prices, stocks, as_of))
            assert rows(house.read(spark, "mart_ticker_summary")) == rows(mart_ticker_summary(prices, stocks, as_of))
        assert incremental.refresh_pending(spark, house, AS_OF).count() == 0
        with pytest.raises(AssertionError, match="was compared"):
            incremental.refresh_pending(spark, house, DAY)
