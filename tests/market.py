"""Small stored tables and a landed feed, made up for the tests, and helpers to load them."""

import datetime as dt
import uuid
from decimal import Decimal

from tickerlake.plans import ingestion
from tickerlake.schemas import DAILY_PRICES, PRICE_FEED, STOCKS, WATCHLIST
from tickerlake.session import fresh_dir
from tickerlake.sinks.warehouse import open_warehouse

# Report date of the checks: bars dated after it are future bars.
AS_OF = dt.date(2026, 12, 31)

STAMP = dt.datetime(2026, 5, 1)
FETCH = dt.datetime(2026, 12, 1, 18)
BAR_VALUES = ["ticker", "price_date", "open", "high", "low", "close", "volume"]


def stored_bar(ticker, day, close, volume=100):
    price = None if close is None else Decimal(close)
    return (ticker, day, price, price, price, price, volume, STAMP)


def feed_bar(fetch_id, ticker, fetched_at, day, close, line_no=1, adj=None):
    return (fetch_id, f"/landing/run={fetch_id}/{ticker}.csv", line_no, ticker, fetched_at,
            day.isoformat(), close, close + 1, close - 1, close, adj, 1000.0)


def small_tables(spark):
    stocks = [("AAA.XC", "Alpha", "NMX", STAMP), ("AAA.XC", "Alpha again", "NMX", STAMP),
              (None, "No ticker", None, STAMP), ("BBB.XC ", "Trailing space", "NMX", STAMP)]
    days = [dt.date(2026, 7, 1) + dt.timedelta(days=i) for i in range(70)]
    stored = [stored_bar("AAA.XC", d, f"{10 + i % 7}.5000") for i, d in enumerate(days[:60])]
    stored += [stored_bar("ZZZ.XC", days[0], "5.0000"), stored_bar("AAA.XC", days[61], None)]
    feed = []
    for i, d in enumerate(days):
        feed.append(feed_bar(1, "AAA.XC", FETCH, d, 20.0 + i, line_no=i + 1))
        feed.append(feed_bar(2, "BBB.XC", FETCH, d, 30.0 + i, line_no=i + 1))
        feed.append(feed_bar(4, "AAA.XC", FETCH + dt.timedelta(days=1), d, 99.0, line_no=i + 1))
    feed.append(feed_bar(3, "UNTRACKED.XC", FETCH, days[0], 1.0))
    # A bar that lands late, dated inside the stored history of AAA.XC.
    feed.append(feed_bar(5, "AAA.XC", FETCH + dt.timedelta(days=2), dt.date(2026, 6, 30), 7.0))
    watch = [("AAA.XC", "Alpha"), ("BBB.XC", "Beta"), ("CCC.XC", "Gamma, no bars")]
    return {
        "stocks": spark.createDataFrame(stocks, STOCKS),
        "daily_prices": spark.createDataFrame(stored, DAILY_PRICES),
        "price_feed": spark.createDataFrame(feed, PRICE_FEED),
        "watchlist": spark.createDataFrame(watch, WATCHLIST),
    }


def new_house(spark, tables, names=("stocks", "daily_prices")):
    house = open_warehouse(spark, f"t_{uuid.uuid4().hex[:10]}", fresh_dir(spark, "test-warehouse"))
    for name in names:
        house.append(tables[name], name)
    return house


def load(spark, house, tables):
    return ingestion.run_ingestion(spark, house, tables["price_feed"], tables["watchlist"], AS_OF, 6, "NMX")


def bars(spark, house):
    return sorted(tuple(r) for r in house.read(spark, "daily_prices").select(*BAR_VALUES).collect())
