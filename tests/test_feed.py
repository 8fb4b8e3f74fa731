"""Feed preparation on small rows built here, including odd ones."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row

from tickerlake.operators import feed, joins
from tickerlake.schemas import PRICE_FEED, WATCHLIST

# Report date of the checks: bars dated after it are future bars.
AS_OF = dt.date(2026, 12, 31)

NAN = float("nan")
T0 = dt.datetime(2026, 7, 1, 18, 30)


def bar(fetch_id, source_file, line_no, ticker, fetched_at, date_text, o=1.0, h=1.0, lo=1.0, c=1.0,
        adj=None, v=100.0):
    return (fetch_id, source_file, line_no, ticker, fetched_at, date_text, o, h, lo, c, adj, v)


def frame(spark, rows):
    return spark.createDataFrame(rows, PRICE_FEED)


def test_coerce_price_date_ignores_time_and_offset(spark):
    rows = [bar(1, "f", i, "A", T0, text) for i, text in enumerate(
        ["2026-07-02", "2026-07-02 00:00:00+02:00", "2026-07-02T00:00:00", "2026-07-03 23:30:00-05:00",
         "not a date"])]
    got = [r.price_date for r in feed.coerce_price_date(frame(spark, rows)).orderBy("line_no").collect()]
    assert got == [dt.date(2026, 7, 2)] * 3 + [dt.date(2026, 7, 3), None]


def test_coerce_price_types_rounds_half_away_and_nulls_nan(spark):
    rows = [
        bar(1, "f", 1, "A", T0, "2026-07-02", o=10.00005, h=-10.00005, lo=NAN, c=1.23454, adj=NAN, v=2.5),
        bar(1, "f", 2, "A", T0, "2026-07-03", o=0.0, h=None, lo=99999999.99994, c=3.0, adj=None, v=-2.5),
        bar(1, "f", 3, "A", T0, "2026-07-06", v=NAN),
    ]
    got = feed.coerce_price_types(frame(spark, rows)).orderBy("line_no").collect()
    assert (got[0].open, got[0].high, got[0].low, got[0].close, got[0].adj_close, got[0].volume) == (
        Decimal("10.0001"), Decimal("-10.0001"), None, Decimal("1.2345"), None, 3)
    assert (got[1].open, got[1].high, got[1].low, got[1].volume) == (
        Decimal("0.0000"), None, Decimal("99999999.9999"), -3)
    assert got[2].volume is None


def test_adjust_prices_only_with_two_numbers_and_nonzero_close(spark):
    rows = [
        bar(1, "f", 1, "A", T0, "2026-07-02", o=10.0, h=12.0, lo=8.0, c=10.0, adj=5.0, v=7.0),
        bar(1, "f", 2, "A", T0, "2026-07-02", o=10.0, h=12.0, lo=8.0, c=0.0, adj=5.0),
        bar(1, "f", 3, "A", T0, "2026-07-02", o=10.0, h=12.0, lo=8.0, c=NAN, adj=5.0),
        bar(1, "f", 4, "A", T0, "2026-07-02", o=10.0, h=12.0, lo=8.0, c=10.0, adj=None),
        bar(1, "f", 5, "A", T0, "2026-07-02", o=NAN, h=12.0, lo=8.0, c=10.0, adj=NAN),
    ]
    got = {r.line_no: r for r in feed.adjust_prices(frame(spark, rows)).collect()}
    assert (got[1].open, got[1].high, got[1].low, got[1].close, got[1].volume) == (5.0, 6.0, 4.0, 5.0, 7.0)
    assert (got[2].open, got[2].close) == (10.0, 0.0)
    assert got[3].open == 10.0 and math.isnan(got[3].close)
    assert (got[4].open, got[4].close) == (10.0, 10.0)
    assert math.isnan(got[5].open) and got[5].close == 10.0


def test_first_write_wins_matches_brute_force(spark):
    # A repeated line inside a file, a file landed twice, and a later fetch
    # with other values for the same bar.
    rows = [
        bar(1, "run=1/A.csv", 1, "A", T0, "2026-07-02", c=1.0),
        bar(1, "run=1/A.csv", 2, "A", T0, "2026-07-02", c=2.0),
        bar(2, "run=1/A.csv", 1, "A", T0, "2026-07-02", c=1.0),
        bar(3, "run=2/A.csv", 1, "A", T0 + dt.timedelta(days=1), "2026-07-02 00:00:00+02:00", c=9.0),
        bar(3, "run=2/A.csv", 2, "A", T0 + dt.timedelta(days=1), "2026-07-03", c=3.0),
        bar(4, "run=0/B.csv", 7, "B", T0 - dt.timedelta(hours=1), "2026-07-02", c=4.0),
        bar(5, "run=0/B.csv", 1, "B", T0, "2026-07-02", c=5.0),
    ]
    got = feed.first_write_wins(feed.coerce_price_date(frame(spark, rows)))
    got = {(r.ticker, r.price_date): (r.fetched_at, r.source_file, r.line_no, r.close) for r in got.collect()}
    expected = {}
    for r in rows:
        key = (r[3], dt.date.fromisoformat(r[5][:10]))
        cand = (r[4], r[1], r[2], r[9])
        if key not in expected or cand < expected[key]:
            expected[key] = cand
    assert got == expected


def test_tag_ticker_takes_file_name(spark):
    rows = [bar(1, "/landing/run=1/abcde.XC.csv", 1, "ABCDE.XC", T0, "2026-07-02"),
            bar(2, "QNDX.XC.csv", 1, "QNDX.XC", T0, "2026-07-02")]
    got = feed.tag_ticker(frame(spark, rows))
    assert got.columns == ["ticker", "date_text", "open", "high", "low", "close", "volume"]
    assert sorted(r.ticker for r in got.collect()) == ["QNDX.XC", "abcde.XC"]


def test_normalize_columns_binds_vendor_layouts(spark):
    two_level = spark.createDataFrame(
        [("Ticker", "X", "X", None), ("Date", None, None, None), ("2026-07-02", "1.5", "2.5", "10")],
        ["('Price', '')", "('Close', 'X')", "('Open', 'X')", "('Volume', 'X')"])
    got = feed.normalize_columns(two_level)
    assert got.columns == ["date_text", "open", "close", "volume"]
    assert [tuple(r) for r in got.collect()] == [("2026-07-02", 2.5, 1.5, 10.0)]
    capitalised = spark.createDataFrame([(3.0, "2026-07-02", 1.0, 2.0, 0.5, 100.0, 9.0)],
                                        ["Close", "Date", "Open", "High", "Low", "Volume", "Adj Close"])
    got = feed.normalize_columns(capitalised)
    assert got.columns == ["date_text", "open", "high", "low", "close", "adj_close", "volume"]


def test_normalize_columns_gives_a_row_per_ticker_of_the_header(spark):
    frame = spark.createDataFrame(
        [("Ticker", "AAA", "BBB", "AAA"), ("2026-07-02", "1.5", "2.5", "10"), ("2026-07-03", "3.5", None, "11")],
        ["Date", "('Close', 'AAA')", "('Close', 'BBB')", "('Volume', 'AAA')"])
    got = feed.normalize_columns(frame)
    assert got.columns == ["ticker", "date_text", "close", "volume"]
    assert sorted(map(tuple, got.collect()), key=repr) == [
        ("AAA", "2026-07-02", 1.5, 10.0), ("AAA", "2026-07-03", 3.5, 11.0),
        ("BBB", "2026-07-02", 2.5, None), ("BBB", "2026-07-03", None, None)]


def test_feed_is_reduced_before_it_meets_the_watchlist(spark, data_root):
    landed = spark.read.parquet(f"{data_root}/sf0.001/price_feed.parquet")
    watchlist = spark.read.parquet(f"{data_root}/sf0.001/watchlist.parquet")
    plan = feed.prepare_price_batch(landed, watchlist, AS_OF, 6)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate [ticker")


def test_lookback_keeps_boundary_and_future(spark):
    prices = spark.createDataFrame(
        [("A", dt.date(2026, 6, 29)), ("A", dt.date(2026, 6, 30)), ("A", dt.date(2027, 2, 1))],
        "ticker string, price_date date")
    got = sorted(r.price_date for r in feed.lookback_filter(prices, AS_OF, 6).collect())
    assert got == [dt.date(2026, 6, 30), dt.date(2027, 2, 1)]


def test_prepare_batch_keeps_tracked_tickers_exactly(spark):
    rows = [
        bar(1, "A.csv", 1, "A.XC", T0, "2026-07-02", c=1.0, adj=None),
        bar(2, "a.csv", 1, "a.xc", T0, "2026-07-02", c=1.0),
        bar(3, "Z.csv", 1, "Z.XC", T0, "2026-07-02", c=1.0),
        bar(4, "A.csv", 2, "A.XC", T0, "2026-06-29", c=1.0),
    ]
    watch = spark.createDataFrame([("A.XC", "Alpha"), ("B.XC", "Beta ")], WATCHLIST)
    batch = feed.prepare_price_batch(frame(spark, rows), watch, AS_OF, 6)
    assert [(r.ticker, r.price_date) for r in batch.collect()] == [("A.XC", dt.date(2026, 7, 2))]
    missing = joins.missing_tickers(watch, frame(spark, rows))
    assert [r.ticker for r in missing.collect()] == ["B.XC"]


def test_new_rows_is_an_anti_join_on_the_key(spark):
    batch = spark.createDataFrame([Row(ticker="A", price_date=dt.date(2026, 7, 1), close=Decimal("2")),
                                   Row(ticker="A", price_date=dt.date(2026, 7, 2), close=Decimal("3"))])
    stored = spark.createDataFrame([Row(ticker="A", price_date=dt.date(2026, 7, 1), close=Decimal("1")),
                                    Row(ticker="A", price_date=dt.date(2026, 7, 1), close=Decimal("1"))])
    got = joins.new_rows(batch, stored).collect()
    assert [(r.price_date, r.close) for r in got] == [(dt.date(2026, 7, 2), Decimal("3"))]
    assert joins.new_rows(batch.limit(0), stored).count() == 0


def test_price_revisions_lists_restated_keys(spark):
    stored = spark.createDataFrame(
        [("A", dt.date(2026, 7, 1), Decimal("1.0000"), Decimal("2.0000"), Decimal("0.5000"), Decimal("1.5000"), 10,
          T0),
         ("A", dt.date(2026, 7, 2), Decimal("1.0000"), None, Decimal("0.5000"), Decimal("1.5000"), 10, T0),
         ("A", dt.date(2026, 7, 3), Decimal("1.0000"), None, Decimal("0.5000"), Decimal("1.5000"), 10, T0)],
        "ticker string, price_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), "
        "close decimal(12,4), volume bigint, ingested_at timestamp")
    batch = spark.createDataFrame(
        [("A", dt.date(2026, 7, 1), Decimal("1.0000"), Decimal("2.0000"), Decimal("0.5000"), Decimal("1.5000"), 10),
         ("A", dt.date(2026, 7, 2), Decimal("1.0000"), None, Decimal("0.5000"), Decimal("1.6000"), 10),
         ("A", dt.date(2026, 7, 3), Decimal("1.0000"), Decimal("2.0000"), Decimal("0.5000"), Decimal("1.5000"), 10),
         ("A", dt.date(2026, 7, 4), Decimal("9.0000"), None, None, None, None)],
        "ticker string, price_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), "
        "close decimal(12,4), volume bigint")
    got = sorted((r.price_date.day, r.close, r.landed_close) for r in joins.price_revisions(batch, stored).collect())
    assert got == [(2, Decimal("1.5000"), Decimal("1.6000")), (3, Decimal("1.5000"), Decimal("1.5000"))]


def test_late_arrivals_counts_bars_left_out_of_their_first_chance(spark):
    from tickerlake.operators.summaries import late_arrivals
    d = dt.datetime
    rows = [
        # First fetch on 07-03 carries history (07-01, 07-02): on time.
        bar(1, "A1.csv", 1, "A", d(2026, 7, 3, 18), "2026-07-01"),
        bar(1, "A1.csv", 2, "A", d(2026, 7, 3, 18), "2026-07-02"),
        # Fetch on 07-06 leaves out 07-03; it lands on 07-10: 4 days late.
        bar(2, "A2.csv", 1, "A", d(2026, 7, 6, 18), "2026-07-02"),
        bar(3, "A3.csv", 1, "A", d(2026, 7, 10, 18), "2026-07-03"),
        # A bar with no fetch after its date is not late.
        bar(3, "A3.csv", 2, "A", d(2026, 7, 10, 18), "2026-07-10"),
        bar(4, "Z.csv", 1, "Z", d(2026, 7, 3, 18), "2026-07-01"),
    ]
    watch = spark.createDataFrame([("A", "Alpha")], WATCHLIST)
    got = [tuple(r) for r in late_arrivals(frame(spark, rows), watch).collect()]
    assert got == [("A", 4, 1, 4)]


def test_stocks_name_drift_and_freshness(spark):
    from tickerlake.operators.summaries import mart_freshness
    stamp = dt.datetime(2026, 1, 1)
    watch = spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("C", ""), ("D", "Delta")], WATCHLIST)
    stocks = spark.createDataFrame(
        [("A", "Alpha", "NMX", stamp), ("B", "Beta  ", "NMX", stamp), ("C", None, "NMX", stamp),
         ("D", "Old Delta", None, stamp), ("D", "Delta", None, stamp)],
        "ticker string, name string, market string, created_at timestamp")
    got = sorted(tuple(r) for r in joins.stocks_name_drift(watch, stocks).collect())
    assert got == [("B", "Beta", "Beta  ", True), ("C", "", None, False), ("D", "Delta", "Old Delta", False)]
    clean = spark.createDataFrame([("A", dt.date(2026, 12, 29)), ("A", dt.date(2026, 6, 1)),
                                   ("B", dt.date(2026, 12, 31))], "ticker string, price_date date")
    fresh = sorted(tuple(r) for r in mart_freshness(clean, watch, AS_OF).collect())
    assert fresh == [("A", dt.date(2026, 12, 29), 2), ("B", dt.date(2026, 12, 31), 0),
                     ("C", None, None), ("D", None, None)]
