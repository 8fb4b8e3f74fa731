"""Weekly and monthly bars against a plain Python roll-up of the same table."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tickerlake.plans import snapshot
from tickerlake.sources.tables import read_table

AS_OF = dt.date(2026, 12, 31)


def _sound(r):
    if r.price_date is None or r.price_date > AS_OF or None in (r.close, r.high, r.low):
        return False
    prices = [p for p in (r.open, r.high, r.low, r.close) if p is not None]
    return r.close > 0 and min(prices) >= 0 and (r.volume or 0) >= 0 and r.low <= r.close <= r.high


def _rolled(rows):
    groups = defaultdict(list)
    for r in filter(_sound, rows):
        groups[r.ticker, "week", r.price_date - dt.timedelta(days=r.price_date.weekday())].append(r)
        groups[r.ticker, "month", r.price_date.replace(day=1)].append(r)
    last, out = {}, set()
    for (ticker, period, start), bars in sorted(groups.items(), key=lambda g: g[0][2]):
        first = min(bars, key=lambda r: (r.price_date, r.open is not None, r.open or 0))
        close = max((r.price_date, r.close) for r in bars)[1]
        volumes = [r.volume for r in bars if r.volume is not None]
        change, before = None, last.get((ticker, period))
        if before is not None:
            with localcontext(prec=60):
                change = ((close - before) / before * 100).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        last[ticker, period] = close
        out.add((ticker, period, start, first.open, max(r.high for r in bars), min(r.low for r in bars), close,
                 sum(volumes) if volumes else None, len(bars), change))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_equal_a_plain_roll_up(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = snapshot.period_bars(spark, data_dir)
    rows = list(map(tuple, found.collect()))
    assert found.columns == ["ticker", "period", "period_start", "open", "high", "low", "close", "volume", "bars", "return_pct"]
    assert rows and len(rows) == len(set(rows))
    assert set(rows) == _rolled(read_table(spark, data_dir, "daily_prices").collect())
