"""Window indicators, summaries and quality rules against brute force on
small series built here, with NULL closes, zero closes and tied values."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from tickerlake.operators import indicators, marts, quality, summaries
from tickerlake.schemas import DAILY_PRICES, STOCKS

# Report date of the checks: bars dated after it are future bars.
AS_OF = dt.date(2026, 12, 31)

Q = Decimal("0.0001")
STAMP = dt.datetime(2026, 1, 1)


def series(ticker, closes, start=dt.date(2026, 1, 1)):
    rows = []
    for i, c in enumerate(closes):
        price = None if c is None else Decimal(c)
        rows.append((ticker, start + dt.timedelta(days=i), price, price, price, price, 10, STAMP))
    return rows


CLOSES_A = ["10.0000", "10.5000", None, "0.0000", "11.2500", "11.2500", "9.9999"] + [
    f"{10 + (i * 37 % 11) / 3:.4f}" for i in range(60)]
CLOSES_B = ["1.0001"]


def prices(spark):
    return spark.createDataFrame(series("A", CLOSES_A) + series("B", CLOSES_B), DAILY_PRICES)


def _dec(c):
    return None if c is None else Decimal(c)


def mean(values):
    vals = [v for v in values if v is not None]
    return (sum(vals) / len(vals)).quantize(Q, ROUND_HALF_UP) if vals else None


def std(values):
    vals = [v for v in values if v is not None]
    if len(vals) < 2:
        return None
    m = sum(vals) / len(vals)
    var = sum((v - m) ** 2 for v in vals) / (len(vals) - 1)
    return var.sqrt().quantize(Q, ROUND_HALF_UP)


def brute(closes):
    out = []
    vals = [_dec(c) for c in closes]
    for i, c in enumerate(vals):
        prev = vals[i - 1] if i else None
        ret = None
        if c is not None and prev is not None and prev != 0:
            ret = ((c - prev) / prev * 100).quantize(Q, ROUND_HALF_UP)
        out.append((mean(vals[max(0, i - 19):i + 1]), mean(vals[max(0, i - 49):i + 1]), prev, ret,
                    std(vals[max(0, i - 19):i + 1])))
    return out


def test_indicators_match_brute_force(spark):
    frame = indicators.with_indicators(
        prices(spark), ["ma_20d", "ma_50d", "prev_close", "daily_return_pct", "volatility_20d"],
        ["ticker", "price_date"])
    got = {}
    for r in frame.collect():
        got.setdefault(r.ticker, []).append(
            (r.price_date, (r.ma_20d, r.ma_50d, r.prev_close, r.daily_return_pct, r.volatility_20d)))
    for ticker, closes in (("A", CLOSES_A), ("B", CLOSES_B)):
        ordered = [v for _, v in sorted(got[ticker])]
        assert ordered == brute(closes)


def test_summary_counts_null_closes_as_days(spark):
    rows = {r.ticker: r for r in summaries.ticker_summary(prices(spark)).collect()}
    vals = [_dec(c) for c in CLOSES_A if c is not None]
    a = rows["A"]
    assert a.trading_days == len(CLOSES_A)
    assert (a.min_close, a.max_close) == (min(vals), max(vals))
    assert a.avg_close == mean(vals) and a.std_close == std(vals)
    assert rows["B"].std_close is None


def test_mart_cleans_before_windows_and_copies_per_stocks_row(spark):
    stocks = spark.createDataFrame(
        [("A", "Alpha", "NMX", STAMP), ("A", "Alpha Two", None, STAMP), (None, "Nobody", "NMX", STAMP)],
        STOCKS)
    mart = marts.mart_stock_analytics(prices(spark), stocks, AS_OF)
    clean = [c for c in CLOSES_A if c is not None and Decimal(c) > 0]
    assert mart.where("ticker = 'A'").count() == 2 * len(clean)
    assert mart.where("ticker = 'B' AND name IS NULL AND market IS NULL").count() == 1
    # The frames of a ticker with two stocks rows hold both copies of a day.
    first_two = mart.where("ticker = 'A'").orderBy("price_date").limit(2).collect()
    assert {r.ma_20d for r in first_two} == {Decimal("10.0000")}


def test_quality_rules_bag_and_null_semantics(spark):
    rows = [
        ("A", dt.date(2026, 1, 1), None, None, None, None, None, STAMP),          # null close only
        ("A", dt.date(2026, 1, 2), Decimal("-1"), Decimal("1"), Decimal("2"), Decimal("3"), -5, STAMP),
        ("A", dt.date(2027, 1, 4), Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), 0, STAMP),
        ("A", dt.date(2026, 1, 5), Decimal("1"), None, Decimal("1"), Decimal("1"), 0, STAMP),  # NULL high
        ("A", dt.date(2026, 1, 6), Decimal("2"), Decimal("2"), Decimal("2"), Decimal("2"), 1, STAMP),
    ]
    frame = spark.createDataFrame(rows, DAILY_PRICES)
    rules = quality.default_rules(AS_OF)
    got = sorted((r.price_date.day, r.check_name) for r in quality.quality_violations(frame, rules).collect())
    assert got == [(1, "null_close"), (2, "close_outside_high_low"), (2, "high_lower_than_low"),
                   (2, "negative_price"), (2, "negative_volume"), (4, "future_date")]
    summary = {r.check_name: (r.issues, r.passed) for r in quality.quality_summary(frame, rules).collect()}
    assert summary == {"null_close": (1, False), "negative_price": (1, False), "negative_volume": (1, False),
                       "high_lower_than_low": (1, False), "future_date": (1, False),
                       "close_outside_high_low": (1, False)}
    verdict = quality.quality_verdict(quality.quality_summary(frame, rules)).first()
    assert (verdict.total_issues, verdict.is_clean) == (6, False)
    empty = quality.quality_summary(frame.limit(0), rules).collect()
    assert sorted(r.issues for r in empty) == [0] * 6 and all(r.passed for r in empty)


def test_spread_of_equal_closes_is_zero(spark):
    frame = spark.createDataFrame(series("C", ["5.0000", "5.0000", "5.0000"]), DAILY_PRICES)
    got = indicators.with_indicators(frame, ["volatility_20d"], ["price_date"]).orderBy("price_date").collect()
    assert [r.volatility_20d for r in got] == [None, Decimal("0.0000"), Decimal("0.0000")]
    summary = summaries.ticker_summary(frame).first()
    assert summary.std_close == Decimal("0.0000")


def test_many_copies_of_a_row_match_brute_force(spark, monkeypatch):
    # Copies are interchangeable, so the brute force runs over the rows in
    # order with each copy repeated in place.
    monkeypatch.setattr(indicators, "COPY_CHUNK", 7)
    plan = [("9.0000", 1), ("10.0000", 120), (None, 60), ("10.5000", 3), ("0.0000", 55), ("12.0000", 1)]
    closes = [c for c, k in plan for _ in range(k)]
    rows = []
    for day, (c, k) in enumerate(plan):
        price = None if c is None else Decimal(c)
        rows += [("A", dt.date(2026, 1, 1) + dt.timedelta(days=day), price, price, price, price, 10, STAMP)] * k
    frame = spark.createDataFrame(rows, DAILY_PRICES)
    counted = frame.groupBy("ticker", "price_date", "close").count()
    names = ["ma_20d", "ma_50d", "prev_close", "daily_return_pct", "volatility_20d"]
    results = [indicators.with_indicators(frame, names, ["price_date"]),
               indicators.with_indicators(counted, names, ["price_date"], copies="count")]
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=day) for day, (_, k) in enumerate(plan) for _ in range(k)]
    expected = sorted(((d, *v) for d, v in zip(days, brute(closes))), key=repr)
    for result in results:
        got = sorted(((r.price_date, r.ma_20d, r.ma_50d, r.prev_close, r.daily_return_pct, r.volatility_20d)
                      for r in result.collect()), key=repr)
        assert len(got) == len(closes)
        assert got == expected


def test_raw_indicators_take_one_shuffle_and_one_window(spark):
    frame = spark.createDataFrame(series("A", ["1.0000", "2.0000"]), DAILY_PRICES)
    plan = indicators.moving_averages(frame)._jdf.queryExecution().sparkPlan().toString()
    executed = indicators.moving_averages(frame)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1
    assert executed.count("Exchange hashpartitioning") == 1
