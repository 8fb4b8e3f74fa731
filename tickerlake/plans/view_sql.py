"""The eight views as Spark SQL, for a catalog that outlives the application.

A view in a lasting catalog is stored as text, so these statements repeat in
SQL what :mod:`tickerlake.operators` computes: means, returns and standard
deviations are exact and rounded once, half away from zero.
"""

from __future__ import annotations

import datetime as _dt

WHOLE = "DECIMAL(38,0)"

MEAN = "CAST(round(try_divide({total}, CAST({n} AS DECIMAL(20,0))), 4) AS DECIMAL(12,4))"
RETURN_PCT = ("CAST(round(try_divide(close - prev_close, CAST(prev_close AS DECIMAL(20,4))) * 100, 4) "
              "AS DECIMAL(22,4))")


def sample_std(n: str, total: str, squares: str) -> str:
    """Sample standard deviation from the count, sum and sum of squares of whole ticks of 0.0001.

    The root is estimated in double and corrected by whole-number comparisons.
    """
    spread = f"CAST(CAST({n} AS {WHOLE}) * {squares} - {total} * {total} AS {WHOLE})"
    pairs = f"CAST({n} * ({n} - 1) AS {WHOLE})"
    guess = f"CAST(floor(sqrt(CAST({spread} AS DOUBLE) / CAST({pairs} AS DOUBLE)) + 0.5D) AS {WHOLE})"

    def above(step: int) -> str:
        """Square of twice the guess plus an odd step, in the units of the spread."""
        side = f"CAST(2 * {guess} + {step} AS {WHOLE})"
        return f"CAST({side} * {side} AS {WHOLE}) * {pairs}"

    exact = (f"CASE WHEN {guess} > 0 AND {above(-1)} > 4 * {spread} THEN {guess} - 1 "
             f"WHEN {above(1)} <= 4 * {spread} THEN {guess} + 1 ELSE {guess} END")
    return f"CASE WHEN {n} >= 2 THEN CAST(CAST({exact} AS DECIMAL(34,4)) / 10000 AS DECIMAL(18,4)) END"


def _framed(source: str, order: str = "price_date") -> str:
    """The rows of ``source`` with the sums of their trailing frames."""
    return f"""
        SELECT *, count(close) OVER short AS n20, sum(close) OVER short AS sum20,
            count(close) OVER long AS n50, sum(close) OVER long AS sum50,
            sum(ticks) OVER short AS ticks20, sum(CAST(ticks * ticks AS {WHOLE})) OVER short AS squares20,
            lag(close) OVER (PARTITION BY ticker ORDER BY {order}) AS prev_close
        FROM (SELECT *, CAST(close * 10000 AS {WHOLE}) AS ticks FROM {source})
        WINDOW short AS (PARTITION BY ticker ORDER BY {order} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
            long AS (PARTITION BY ticker ORDER BY {order} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""


def _summary(source: str, keys: str) -> str:
    return f"""
        SELECT {keys}, trading_days, min_close, max_close, {MEAN.format(total="total", n="n")} AS avg_close,
            {sample_std("n", "ticks", "squares")} AS std_close, from_date, to_date
        FROM (SELECT {keys}, count(*) AS trading_days, min(close) AS min_close, max(close) AS max_close,
                count(close) AS n, sum(close) AS total, sum(CAST(close * 10000 AS {WHOLE})) AS ticks,
                sum(CAST(CAST(close * 10000 AS {WHOLE}) * CAST(close * 10000 AS {WHOLE}) AS {WHOLE})) AS squares,
                min(price_date) AS from_date, max(price_date) AS to_date
            FROM {source} GROUP BY {keys})"""


def view_statements(prices: str, stocks: str, as_of: _dt.date | None = None) -> dict[str, str]:
    """View name to query over the named tables.

    Without ``as_of`` the report date is the day on which a view is read.
    """
    report_date = f"DATE '{as_of}'" if as_of else "current_date()"
    ma_20d, ma_50d = (MEAN.format(total=f"sum{rows}", n=f"n{rows}") for rows in (20, 50))
    volatility = sample_std("n20", "ticks20", "squares20")
    clean = f"""
        SELECT ticker, price_date, open, high, low, close, volume, ingested_at FROM {prices}
        WHERE close > 0 AND high >= low AND price_date <= {report_date}"""
    enriched = f"""(
        SELECT p.ticker, s.name, s.market, p.price_date, p.open, p.high, p.low, p.close, p.volume
        FROM ({clean}) p LEFT JOIN {stocks} s ON p.ticker = s.ticker)"""
    return {
        "moving_averages": f"SELECT ticker, price_date, close, {ma_20d} AS ma_20d, {ma_50d} AS ma_50d FROM ({_framed(prices)})",
        "daily_returns": f"SELECT ticker, price_date, close, prev_close, {RETURN_PCT} AS daily_return_pct FROM ({_framed(prices)})",
        "volatility": f"SELECT ticker, price_date, close, {volatility} AS volatility_20d FROM ({_framed(prices)})",
        "ticker_summary": _summary(prices, "ticker"),
        "stg_daily_prices": clean,
        "stg_stocks": f"SELECT ticker, name, market, created_at FROM {stocks}",
        "mart_stock_analytics": f"""
            SELECT ticker, name, market, price_date, open, high, low, close, volume, {ma_20d} AS ma_20d,
                {ma_50d} AS ma_50d, {RETURN_PCT} AS daily_return_pct, {volatility} AS volatility_20d
            FROM ({_framed(enriched, "price_date, name, market")})""",
        "mart_ticker_summary": _summary(enriched, "ticker, name, market"),
    }
