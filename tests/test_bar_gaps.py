"""Gaps between usable bars against a plain Python walk over the trading days."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from tickerlake.plans import snapshot
from tickerlake.sources.tables import read_table

AS_OF = dt.date(2026, 12, 31)


def _gaps(rows):
    rows = [r for r in rows if r.price_date is not None and r.price_date <= AS_OF]
    calendar = sorted({r.price_date for r in rows})
    stored, usable = defaultdict(set), defaultdict(set)
    for r in rows:
        stored[r.ticker].add(r.price_date)
        if None not in (r.close, r.high, r.low) and r.close > 0 and r.high >= r.low:
            usable[r.ticker].add(r.price_date)
    found = []
    for ticker, good in usable.items():
        run = None  # days since the last usable bar
        for day in calendar:
            if day in good:
                if run:
                    found.append((ticker, run[0], run[-1], len(run), len(stored[ticker].intersection(run))))
                run = []
            elif run is not None:
                run.append(day)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gaps_equal_a_walk_over_the_calendar(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = snapshot.bar_gaps(spark, data_dir)
    assert found.columns == ["ticker", "first_day", "last_day", "missing_days", "rejected_days"]
    expected = _gaps(read_table(spark, data_dir, "daily_prices").collect())
    assert expected and sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
