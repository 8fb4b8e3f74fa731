"""Beta and correlation against numpy over the same sound bars."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from tickerlake.operators.quality import default_rules, sound_bars
from tickerlake.operators.staging import stg_daily_prices
from tickerlake.operators.summaries import index_beta
from tickerlake.plans import snapshot
from tickerlake.settings import INDEX_TICKER
from tickerlake.sources.tables import read_table

AS_OF = dt.date(2026, 12, 31)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_beta_equals_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    prices = sound_bars(stg_daily_prices(read_table(spark, data_dir, "daily_prices"), AS_OF), default_rules(AS_OF))
    closes = defaultdict(dict)
    for r in prices.collect():
        closes[r.ticker][r.price_date] = float(r.close)
    index = closes.pop(INDEX_TICKER, {})
    closes.pop(None, None)
    found = {r.ticker: r for r in snapshot.index_beta(spark, data_dir).collect()}
    common = {t: sorted(index.keys() & own.keys()) for t, own in closes.items()}
    assert found.keys() == {t for t, days in common.items() if days}
    for ticker, row in found.items():
        own, market = (np.array([side[d] for d in common[ticker]]) for side in (closes[ticker], index))
        own, market = own[1:] / own[:-1] - 1, market[1:] / market[:-1] - 1
        assert row.n_returns == len(own)
        if len(own) > 1:
            assert row.beta == pytest.approx(np.cov(own, market)[0, 1] / np.var(market, ddof=1))
            assert row.correlation == pytest.approx(np.corrcoef(own, market)[0, 1])


def test_no_beta_without_two_different_returns(spark):
    days = [dt.date(2026, 7, d) for d in (1, 2, 3)]
    rows = [("I", d, c) for d, c in zip(days, (10.0, 11.0, 10.0))]
    rows += [("FLAT", d, 5.0) for d in days] + [("TWO", d, 5.0 + d.day) for d in days[:2]] + [("ONE", days[0], 1.0)]
    bars = spark.createDataFrame(rows, "ticker string, price_date date, close double")
    found = {r.ticker: (r.n_returns, r.beta, r.correlation) for r in index_beta(bars, "I").collect()}
    assert found == {"FLAT": (2, 0.0, None), "TWO": (1, None, None), "ONE": (0, None, None)}
