"""Run a SQL statement with DuckDB over the Parquet tables of a folder and
compare its rows with a Spark DataFrame's."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["price_feed", "watchlist", "stocks", "daily_prices"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.0001")) if v.as_tuple().exponent <= -4 else v, "f")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the two results, as readable lines (empty if equal)."""
    names, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns {spark_df.columns} != {names}")
    if ordered:
        if [tuple(_norm(v) for v in r) for r in got] != [tuple(_norm(v) for v in r) for r in expected]:
            problems.append("ordered rows differ")
        return problems
    g, e = normalized(got), normalized(expected)
    if g != e:
        extra, missing = g - e, e - g
        problems.append(f"{sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows; "
                        f"e.g. got {list(extra)[:2]} expected {list(missing)[:2]}")
    return problems
