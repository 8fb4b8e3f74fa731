"""Plain SQL statements of what the snapshot queries return (DuckDB dialect).

Each constant is an independent statement of one query of
:mod:`tickerlake.plans.snapshot` over the stored tables registered as views
under their own names (``daily_prices``, ``stocks``, ``price_feed``,
``watchlist``). Rounded measures are computed in exact integer ticks
(1 tick = 0.0001) and rounded half away from zero, so they check the Spark
results digit for digit. The tests run them with DuckDB next to the
DataFrame queries.
"""

from __future__ import annotations

AS_OF = "DATE '2026-12-31'"
LOOKBACK_START = "DATE '2026-06-30'"


def _div_half_away(a: str, b: str) -> str:
    """Integer a / b rounded half away from zero, on HUGEINT."""
    return (f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))")


def _ticks_to(value: str, precision: int) -> str:
    return f"CAST(CAST({value} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL({precision},4))"


def _sample_std(n: str, s: str, q: str) -> str:
    """Correctly rounded sqrt((n*q - s*s) / (n*(n-1))) in ticks, as SQL."""
    num = f"({n} * {q} - {s} * {s})"
    den = f"({n} * ({n} - 1))"
    guess = f"CAST(floor(sqrt(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE)) + 0.5) AS HUGEINT)"
    lo = f"(({guess} - 1) * 2 + 1)"
    hi = f"({guess} * 2 + 1)"
    exact = (f"CASE WHEN {guess} > 0 AND {lo} * {lo} * {den} > 4 * {num} THEN {guess} - 1 "
             f"WHEN {hi} * {hi} * {den} <= 4 * {num} THEN {guess} + 1 ELSE {guess} END")
    return f"CASE WHEN {n} >= 2 THEN {_ticks_to(exact, 18)} END"


def _window_metrics(source: str, extra: str = "", order: str = "price_date") -> str:
    """Per-row frame moments over one ticker's rows ordered by date."""
    return f"""
    WITH b AS (
        SELECT *, CAST(round(close * 10000) AS HUGEINT) AS t FROM {source}
    ),
    m AS (
        SELECT *,
            count(t) OVER w20 AS n20, sum(t) OVER w20 AS s20, sum(t * t) OVER w20 AS q20,
            count(t) OVER w50 AS n50, sum(t) OVER w50 AS s50,
            lag(t) OVER w AS p {extra}
        FROM b
        WINDOW w AS (PARTITION BY ticker ORDER BY {order}),
               w20 AS (PARTITION BY ticker ORDER BY {order} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
               w50 AS (PARTITION BY ticker ORDER BY {order} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
    )"""


MA20 = f"CASE WHEN n20 > 0 THEN {_ticks_to(_div_half_away('s20', 'n20'), 12)} END"
MA50 = f"CASE WHEN n50 > 0 THEN {_ticks_to(_div_half_away('s50', 'n50'), 12)} END"
PREV = _ticks_to("p", 12)
RETURN_PCT = (f"CASE WHEN p <> 0 AND t IS NOT NULL THEN "
              f"{_ticks_to(_div_half_away('(t - p) * 1000000', 'p'), 22)} END")
VOL20 = _sample_std("n20", "s20", "q20")

_RAW = _window_metrics("daily_prices")

MA_20D_SQL = f"{_RAW} SELECT ticker, price_date, {MA20} AS ma_20d FROM m"
MA_50D_SQL = f"{_RAW} SELECT ticker, price_date, {MA50} AS ma_50d FROM m"
PREV_CLOSE_SQL = f"{_RAW} SELECT ticker, price_date, {PREV} AS prev_close FROM m"
DAILY_RETURN_PCT_SQL = f"{_RAW} SELECT ticker, price_date, {RETURN_PCT} AS daily_return_pct FROM m"
VOLATILITY_20D_SQL = f"{_RAW} SELECT ticker, price_date, {VOL20} AS volatility_20d FROM m"
MOVING_AVERAGES_SQL = f"{_RAW} SELECT ticker, price_date, close, {MA20} AS ma_20d, {MA50} AS ma_50d FROM m"
DAILY_RETURNS_SQL = (f"{_RAW} SELECT ticker, price_date, close, {PREV} AS prev_close, "
                     f"{RETURN_PCT} AS daily_return_pct FROM m")
VOLATILITY_SQL = f"{_RAW} SELECT ticker, price_date, close, {VOL20} AS volatility_20d FROM m"

CLEAN_FILTER = f"close IS NOT NULL AND close > 0 AND high >= low AND price_date <= {AS_OF}"

STG_DAILY_PRICES_SQL = f"SELECT * FROM daily_prices WHERE {CLEAN_FILTER}"
STG_STOCKS_SQL = "SELECT ticker, name, market, created_at FROM stocks"

_MART = _window_metrics(
    f"(SELECT p.ticker, s.name, s.market, p.price_date, p.open, p.high, p.low, p.close, p.volume "
    f"FROM daily_prices p LEFT JOIN stocks s ON p.ticker = s.ticker "
    f"WHERE p.close IS NOT NULL AND p.close > 0 AND p.high >= p.low AND p.price_date <= {AS_OF})",
    order="price_date, name NULLS FIRST, market NULLS FIRST",
)

MART_STOCK_ANALYTICS_SQL = (
    f"{_MART} SELECT ticker, name, market, price_date, open, high, low, close, volume, "
    f"{MA20} AS ma_20d, {MA50} AS ma_50d, {RETURN_PCT} AS daily_return_pct, {VOL20} AS volatility_20d FROM m"
)


def _summary(source: str, group: str) -> str:
    n, s, q = "count(t)", "sum(t)", "sum(t * t)"
    return f"""
    WITH b AS (SELECT *, CAST(round(close * 10000) AS HUGEINT) AS t FROM {source})
    SELECT {group}, CAST(count(*) AS BIGINT) AS trading_days,
        CAST(min(close) AS DECIMAL(12,4)) AS min_close, CAST(max(close) AS DECIMAL(12,4)) AS max_close,
        CASE WHEN {n} > 0 THEN {_ticks_to(_div_half_away(s, 'CAST(' + n + ' AS HUGEINT)'), 12)} END AS avg_close,
        {_sample_std('CAST(' + n + ' AS HUGEINT)', s, q)} AS std_close,
        min(price_date) AS from_date, max(price_date) AS to_date
    FROM b GROUP BY {group}"""


TICKER_SUMMARY_SQL = _summary("daily_prices", "ticker")
MART_TICKER_SUMMARY_SQL = _summary(
    f"(SELECT p.*, s.name, s.market FROM daily_prices p LEFT JOIN stocks s ON p.ticker = s.ticker "
    f"WHERE p.close IS NOT NULL AND p.close > 0 AND p.high >= p.low AND p.price_date <= {AS_OF})",
    "ticker, name, market",
)

# Rule name, SQL predicate and logged issue text of each quality check.
_RULES = [
    ("null_close", "close IS NULL", "Close price is NULL"),
    ("negative_price", "open < 0 OR high < 0 OR low < 0 OR close < 0", "One or more prices are negative"),
    ("negative_volume", "volume < 0", "Volume is negative"),
    ("high_lower_than_low", "high < low", "High is lower than low"),
    ("future_date", f"price_date > {AS_OF}", "Price date is in the future"),
    ("close_outside_high_low", "close > high OR close < low", "Close is outside high/low range"),
]


def _rule_sql(name: str, predicate: str, issue: str) -> str:
    return (f"SELECT ticker, price_date, '{name}' AS check_name, '{issue}' AS issue "
            f"FROM daily_prices WHERE coalesce({predicate}, false)")


RULE_SQL = {name: _rule_sql(name, pred, issue) for name, pred, issue in _RULES}
QUALITY_VIOLATIONS_SQL = " UNION ALL ".join(RULE_SQL.values())
QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS issues, count(*) = 0 AS passed "
    f"FROM daily_prices WHERE coalesce({pred}, false)" for name, pred, _ in _RULES
)
QUALITY_VERDICT_SQL = (
    f"SELECT CAST(sum(issues) AS BIGINT) AS total_issues, sum(issues) = 0 AS is_clean "
    f"FROM ({QUALITY_SUMMARY_SQL})"
)

STAGING_REJECTS_SQL = f"""
    SELECT *, CASE WHEN close IS NULL THEN 'close_null'
                   WHEN close <= 0 THEN 'close_not_positive'
                   WHEN high IS NULL OR low IS NULL OR high < low THEN 'high_below_low'
                   ELSE 'future_date' END AS reason
    FROM daily_prices WHERE NOT coalesce({CLEAN_FILTER}, false)"""

ENRICH_PRICES_SQL = ("SELECT p.*, s.name, s.market FROM daily_prices p "
                     "LEFT JOIN stocks s ON p.ticker = s.ticker")

NOT_NULL_CONTRACT_SQL = """
    SELECT 'daily_prices' AS table_name, 'ticker' AS column_name,
           CAST(count(*) FILTER (WHERE ticker IS NULL) AS BIGINT) AS failures,
           count(*) FILTER (WHERE ticker IS NULL) = 0 AS passed FROM daily_prices
    UNION ALL SELECT 'daily_prices', 'price_date', count(*) FILTER (WHERE price_date IS NULL),
           count(*) FILTER (WHERE price_date IS NULL) = 0 FROM daily_prices
    UNION ALL SELECT 'daily_prices', 'close', count(*) FILTER (WHERE close IS NULL),
           count(*) FILTER (WHERE close IS NULL) = 0 FROM daily_prices
    UNION ALL SELECT 'stocks', 'ticker', count(*) FILTER (WHERE ticker IS NULL),
           count(*) FILTER (WHERE ticker IS NULL) = 0 FROM stocks"""

UNIQUE_CONTRACT_SQL = """
    SELECT ticker AS value, CAST(count(*) AS BIGINT) AS n_records FROM stocks
    WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1"""

PRIMARY_KEY_CONTRACT_SQL = """
    SELECT ticker, price_date, CAST(count(*) AS BIGINT) AS n_records FROM daily_prices
    GROUP BY ticker, price_date HAVING count(*) > 1"""

SOURCE_TESTS_SQL = f"""
    SELECT table_name, column_name, 'not_null' AS test_name, failures, passed FROM ({NOT_NULL_CONTRACT_SQL})
    UNION ALL
    SELECT 'stocks', 'ticker', 'unique', CAST(count(*) AS BIGINT), count(*) = 0 FROM ({UNIQUE_CONTRACT_SQL})"""

SCAN_RAW_TABLES_SQL = "SELECT * FROM daily_prices"
LOOKBACK_FILTER_SQL = f"SELECT * FROM daily_prices WHERE price_date >= {LOOKBACK_START}"
TICKER_HISTORY_SQL = "SELECT * FROM daily_prices WHERE ticker = 'QNDX.XC' ORDER BY price_date DESC"
TICKER_UNIVERSE_SQL = "SELECT ticker, name, 'NMX' AS market FROM watchlist"

SCAN_PRICE_FILES_SQL = "SELECT * FROM price_feed"
TRACKED_PRICES_SQL = "SELECT * FROM price_feed WHERE ticker IN (SELECT ticker FROM watchlist)"
MISSING_TICKERS_SQL = ("SELECT DISTINCT ticker FROM watchlist "
                       "WHERE ticker NOT IN (SELECT DISTINCT ticker FROM price_feed)")
TAG_TICKER_SQL = """
    SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '\\.csv$', '') AS ticker,
           date_text, open, high, low, close, volume FROM price_feed"""
COERCE_PRICE_DATE_SQL = ("SELECT source_file, line_no, date_text, "
                         "try_strptime(left(date_text, 10), '%Y-%m-%d')::DATE AS price_date FROM price_feed")
ADJUST_PRICES_SQL = """
    SELECT source_file, line_no,
        CASE WHEN adj_ok THEN open * (adj_close / close) ELSE open END AS open,
        CASE WHEN adj_ok THEN high * (adj_close / close) ELSE high END AS high,
        CASE WHEN adj_ok THEN low * (adj_close / close) ELSE low END AS low,
        CASE WHEN adj_ok THEN adj_close ELSE close END AS close, volume
    FROM (SELECT *, coalesce(lower(CAST(adj_close AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%' AND close <> 0, false) AS adj_ok
          FROM price_feed)"""

FIRST_WRITE_WINS_SQL = """
    SELECT fetch_id, source_file, line_no, ticker, fetched_at, date_text, price_date,
           open, high, low, close, adj_close, volume
    FROM (SELECT *, try_strptime(left(date_text, 10), '%Y-%m-%d')::DATE AS price_date,
                 row_number() OVER (PARTITION BY ticker, try_strptime(left(date_text, 10), '%Y-%m-%d')::DATE
                                    ORDER BY fetched_at, source_file, line_no) AS rn
          FROM price_feed)
    WHERE rn = 1"""


# Any NaN, whatever its bits, is written "nan" or "-nan" as text; isnan()
# misses some bit patterns, so the statements test the text form.
def _price(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(12,4))"


_BATCH = f"""
    SELECT ticker, price_date,
        {_price('CASE WHEN adj_ok THEN open * (adj_close / close) ELSE open END')} AS open,
        {_price('CASE WHEN adj_ok THEN high * (adj_close / close) ELSE high END')} AS high,
        {_price('CASE WHEN adj_ok THEN low * (adj_close / close) ELSE low END')} AS low,
        {_price('CASE WHEN adj_ok THEN adj_close ELSE close END')} AS close,
        TRY_CAST(round(volume) AS BIGINT) AS volume
    FROM (SELECT *, coalesce(lower(CAST(adj_close AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%' AND close <> 0, false) AS adj_ok
          FROM ({FIRST_WRITE_WINS_SQL})
          WHERE ticker IN (SELECT ticker FROM watchlist) AND price_date >= {LOOKBACK_START})"""

PREPARE_PRICE_BATCH_SQL = _BATCH
NEW_ROWS_SQL = (f"SELECT b.* FROM ({_BATCH}) b WHERE NOT EXISTS (SELECT 1 FROM daily_prices d "
                f"WHERE d.ticker = b.ticker AND d.price_date = b.price_date)")
INSERTED_COUNTS_SQL = f"""
    SELECT b.ticker, CAST(count(*) FILTER (WHERE d.ticker IS NULL) AS BIGINT) AS inserted
    FROM ({_BATCH}) b LEFT JOIN (SELECT DISTINCT ticker, price_date FROM daily_prices) d
      ON d.ticker = b.ticker AND d.price_date = b.price_date
    GROUP BY b.ticker"""

COERCE_PRICE_TYPES_SQL = f"""
    SELECT source_file, line_no, {_price('open')} AS open, {_price('high')} AS high, {_price('low')} AS low,
           {_price('close')} AS close, {_price('adj_close')} AS adj_close,
           TRY_CAST(round(volume) AS BIGINT) AS volume
    FROM price_feed"""

_REVISED = ["open", "high", "low", "close", "volume"]
PRICE_REVISIONS_SQL = (
    "SELECT d.ticker, d.price_date, d.open, d.high, d.low, d.close, d.volume, "
    + ", ".join(f"b.{c} AS landed_{c}" for c in _REVISED)
    + f" FROM daily_prices d JOIN ({_BATCH}) b ON d.ticker = b.ticker AND d.price_date = b.price_date WHERE "
    + " OR ".join(f"d.{c} IS DISTINCT FROM b.{c}" for c in _REVISED)
)

LATE_ARRIVALS_SQL = """
    WITH f AS (SELECT ticker, fetched_at, try_strptime(left(date_text, 10), '%Y-%m-%d')::DATE AS price_date
               FROM price_feed WHERE ticker IN (SELECT ticker FROM watchlist)),
    b AS (SELECT ticker, price_date, CAST(min(fetched_at) AS DATE) AS landed_on FROM f
          WHERE price_date IS NOT NULL GROUP BY ticker, price_date),
    d AS (SELECT DISTINCT ticker, CAST(fetched_at AS DATE) AS day FROM f),
    c AS (SELECT b.*, (SELECT min(d.day) FROM d WHERE d.ticker = b.ticker AND d.day > b.price_date) AS chance
          FROM b)
    SELECT ticker, CAST(count(*) AS BIGINT) AS bars,
           CAST(count(*) FILTER (WHERE landed_on > chance) AS BIGINT) AS late_bars,
           CAST(max(CASE WHEN landed_on > chance THEN landed_on - chance END) AS INTEGER) AS max_delay_days
    FROM c GROUP BY ticker"""

STOCKS_NAME_DRIFT_SQL = """
    SELECT w.ticker, w.name AS configured_name, s.name AS stored_name,
           coalesce(trim(w.name) = trim(s.name), false) AS trim_only
    FROM watchlist w JOIN stocks s ON s.ticker = w.ticker
    WHERE w.name IS DISTINCT FROM s.name"""

MART_FRESHNESS_SQL = f"""
    SELECT w.ticker, c.last_clean_date, CAST({AS_OF} - c.last_clean_date AS INTEGER) AS days_behind
    FROM watchlist w LEFT JOIN (SELECT ticker, max(price_date) AS last_clean_date FROM daily_prices
                                WHERE {CLEAN_FILTER} GROUP BY ticker) c ON c.ticker = w.ticker"""

_VERSIONED = ["open", "high", "low", "close", "volume"]
_CHANGES = " OR ".join(
    f"({c} IS NULL) <> (lag({c}) OVER w IS NULL) OR coalesce(abs({c} - lag({c}) OVER w) > "
    f"greatest(abs({c}), abs(lag({c}) OVER w)) * 1e-6, false)" for c in _VERSIONED)
PRICE_VERSIONS_SQL = f"""
    WITH lines AS (
        SELECT DISTINCT f.ticker, try_strptime(left(f.date_text, 10), '%Y-%m-%d')::DATE AS price_date,
            f.fetched_at, f.source_file, f.line_no,
            {", ".join(f"CASE WHEN lower(CAST(a.{c} AS VARCHAR)) NOT LIKE '%nan%' THEN a.{c} END AS {c}" for c in _VERSIONED)}
        FROM price_feed f JOIN ({ADJUST_PRICES_SQL}) a ON a.source_file = f.source_file AND a.line_no = f.line_no),
    marked AS (
        SELECT *, row_number() OVER w = 1 OR {_CHANGES} AS starts FROM lines
        WINDOW w AS (PARTITION BY ticker, price_date ORDER BY fetched_at, source_file, line_no))
    SELECT ticker, price_date, row_number() OVER v AS version, fetched_at AS known_from,
        lead(fetched_at) OVER v AS known_until, {", ".join(_VERSIONED)}
    FROM marked WHERE starts
    WINDOW v AS (PARTITION BY ticker, price_date ORDER BY fetched_at, source_file, line_no)"""

# Each entry is matched with the exits after it by a search, not by their order.
CROSSOVER_TRADES_SQL = f"""
    WITH sound AS (
        SELECT ticker, price_date, close, CAST(round(close * 10000) AS HUGEINT) AS t,
            row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS bar
        FROM daily_prices WHERE {CLEAN_FILTER}
            AND NOT ({" OR ".join(f"coalesce({predicate}, false)" for _, predicate, _ in _RULES)})),
    signals AS (
        SELECT *, bar >= 50 AND 5 * sum(t) OVER (PARTITION BY ticker ORDER BY bar ROWS 19 PRECEDING)
            > 2 * sum(t) OVER (PARTITION BY ticker ORDER BY bar ROWS 49 PRECEDING) AS is_on FROM sound),
    turned AS (
        SELECT a.ticker, a.bar + 1 AS bar, a.is_on FROM signals a LEFT JOIN signals b ON a.ticker = b.ticker AND b.bar = a.bar - 1
        WHERE a.is_on <> coalesce(b.is_on, false)),
    ends AS (
        SELECT e.ticker, e.bar, (SELECT min(x.bar) FROM turned x WHERE x.ticker = e.ticker AND NOT x.is_on AND x.bar > e.bar) AS left_at,
            (SELECT max(s.bar) FROM sound s WHERE s.ticker = e.ticker) AS last_bar
        FROM turned e WHERE e.is_on)
    SELECT n.ticker, n.price_date AS entry_date, n.close AS entry_close, x.price_date AS exit_date, x.close AS exit_close,
        CAST(coalesce(x.bar, e.last_bar) - n.bar AS BIGINT) AS bars_held,
        {_ticks_to(_div_half_away("(coalesce(x.t, l.t) - n.t) * 1000000", "n.t"), 22)} AS return_pct
    FROM ends e JOIN sound n ON n.ticker = e.ticker AND n.bar = e.bar
    JOIN sound l ON l.ticker = e.ticker AND l.bar = e.last_bar
    LEFT JOIN sound x ON x.ticker = e.ticker AND x.bar = e.left_at"""

# Query name -> statement of its result.
STATEMENTS = {
    "price_versions": PRICE_VERSIONS_SQL,
    "crossover_trades": CROSSOVER_TRADES_SQL,
    "ma_20d": MA_20D_SQL,
    "ma_50d": MA_50D_SQL,
    "prev_close": PREV_CLOSE_SQL,
    "daily_return_pct": DAILY_RETURN_PCT_SQL,
    "volatility_20d": VOLATILITY_20D_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "volatility": VOLATILITY_SQL,
    "ticker_summary": TICKER_SUMMARY_SQL,
    "mart_ticker_summary": MART_TICKER_SUMMARY_SQL,
    "mart_stock_analytics": MART_STOCK_ANALYTICS_SQL,
    "stg_daily_prices": STG_DAILY_PRICES_SQL,
    "stg_stocks": STG_STOCKS_SQL,
    "staging_rejects": STAGING_REJECTS_SQL,
    "enrich_prices": ENRICH_PRICES_SQL,
    **RULE_SQL,
    "quality_violations": QUALITY_VIOLATIONS_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "quality_verdict": QUALITY_VERDICT_SQL,
    "not_null_contract": NOT_NULL_CONTRACT_SQL,
    "unique_contract": UNIQUE_CONTRACT_SQL,
    "primary_key_contract": PRIMARY_KEY_CONTRACT_SQL,
    "source_tests": SOURCE_TESTS_SQL,
    "scan_raw_tables": SCAN_RAW_TABLES_SQL,
    "lookback_filter": LOOKBACK_FILTER_SQL,
    "ticker_history": TICKER_HISTORY_SQL,
    "ticker_universe": TICKER_UNIVERSE_SQL,
    "scan_price_files": SCAN_PRICE_FILES_SQL,
    "tracked_prices": TRACKED_PRICES_SQL,
    "missing_tickers": MISSING_TICKERS_SQL,
    "tag_ticker": TAG_TICKER_SQL,
    "coerce_price_date": COERCE_PRICE_DATE_SQL,
    "adjust_prices": ADJUST_PRICES_SQL,
    "first_write_wins": FIRST_WRITE_WINS_SQL,
    "prepare_price_batch": PREPARE_PRICE_BATCH_SQL,
    "new_rows": NEW_ROWS_SQL,
    "inserted_counts": INSERTED_COUNTS_SQL,
    "coerce_price_types": COERCE_PRICE_TYPES_SQL,
    "price_revisions": PRICE_REVISIONS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "stocks_name_drift": STOCKS_NAME_DRIFT_SQL,
    "mart_freshness": MART_FRESHNESS_SQL,
}
