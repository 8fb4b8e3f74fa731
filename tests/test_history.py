"""Price bases, versions and trades against plain Python over made-up series; database and clustered loads."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from market import AS_OF, FETCH, feed_bar, stored_bar
from tickerlake.operators.feed import prepare_price_batch
from tickerlake.operators.history import price_versions, rebase_history
from tickerlake.operators.trades import crossover_trades
from tickerlake.schemas import BAR_COLUMNS, DAILY_PRICES, PRICE_FEED

START = dt.date(2026, 1, 5)


def day(n):
    return START + dt.timedelta(days=n)


def test_a_history_with_two_splits_ends_on_the_basis_of_its_newest_fetch(spark):
    """True prices are whole numbers on today's basis; before each split they were quoted higher."""
    splits = {60: 2.0, 130: 5.0}

    def quoted(n, seen_on):
        """The price of day n as a fetch on a later day has it."""
        return (100 + n) * float(eval("*".join(str(by) for at, by in splits.items() if at > seen_on) or "1"))

    fetches = range(50, 200, 10)
    feed = [feed_bar(at, "AAA.XC", dt.datetime.combine(day(at), dt.time(18)), day(n), quoted(n, at), line_no=n)
            for at in fetches for n in range(max(0, at - 40), at + 1)]
    # A wrong landed price and a wrong stored one change nothing around them.
    feed.append(feed_bar(90, "AAA.XC", dt.datetime.combine(day(90), dt.time(18)), day(85), 1.0, line_no=999))
    stored = [stored_bar("AAA.XC", day(n), f"{quoted(n, n):.4f}") for n in range(200) if n != 100]
    stored += [stored_bar("AAA.XC", day(100), "-4.0000"), stored_bar("BBB.XC", day(1), "7.0000")]
    rebased = rebase_history(spark.createDataFrame(stored, DAILY_PRICES), spark.createDataFrame(feed, PRICE_FEED))
    found = {(r.ticker, r.price_date): r for r in rebased.collect()}
    assert len(found) == len(stored)
    assert {n: found["AAA.XC", day(n)].close for n in range(200) if n != 100} == {n: Decimal(100 + n) for n in range(200) if n != 100}
    assert found["AAA.XC", day(100)].factor == pytest.approx(0.2) and found["BBB.XC", day(1)].close == 7


def test_versions_start_where_values_change(spark):
    times = [FETCH + dt.timedelta(hours=h) for h in range(6)]
    closes = [10.0, 10.000001, 11.0, float("nan"), None, 11.0]
    rows = [feed_bar(i, "AAA.XC", t, START, 1.0)[:6] + (1.0, 1.0, 1.0, c, None, 5.0) for i, (t, c) in enumerate(zip(times, closes))]
    found = price_versions(spark.createDataFrame(rows + rows[:2], PRICE_FEED)).orderBy("version").collect()
    assert [(r.version, r.close, r.known_from, r.known_until) for r in found] == [
        (1, 10.0, times[0], times[2]), (2, 11.0, times[2], times[3]), (3, None, times[3], times[5]), (4, 11.0, times[5], None)]


def test_trades_use_the_bar_after_the_crossing(spark):
    closes = [10] * 50 + [12] * 30 + [5] * 40 + [9] * 10 + [30]
    rows = [stored_bar("AAA.XC", day(n), f"{c}.0000") for n, c in enumerate(closes)]
    on = [n >= 49 and 5 * sum(closes[n - 19:n + 1]) > 2 * sum(closes[n - 49:n + 1]) for n in range(len(closes))]
    expected, entry = [], None
    for n in range(1, len(closes)):
        if on[n - 1] and entry is None:
            entry = n
        elif not on[n - 1] and entry is not None:
            expected.append((day(entry), day(n), n - entry, round(100 * (closes[n] - closes[entry]) / closes[entry], 4)))
            entry = None
    # The last one is still open.
    expected.append((day(entry), None, n - entry, round(100 * (closes[n] - closes[entry]) / closes[entry], 4)))
    found = crossover_trades(spark.createDataFrame(rows, DAILY_PRICES)).orderBy("entry_date").collect()
    assert [(r.entry_date, r.exit_date, r.bars_held, float(r.return_pct)) for r in found] == expected and len(expected) == 2


def batch_of(spark, tables):
    return prepare_price_batch(tables["price_feed"], tables["watchlist"], AS_OF, 6).checkpoint()


def values(frame):
    return sorted(map(tuple, frame.select(*BAR_COLUMNS).collect()), key=repr)
