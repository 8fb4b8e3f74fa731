"""Quality rules over stored bars: they log, they never block.

Each rule is ``(check_name, predicate, issue)``. A predicate that
evaluates to NULL is not a violation. All rules are evaluated in a single
scan: every bar yields an array of the rules it breaks, which ``inline``
expands into one violation row per broken rule (a bag union, with no
deduplication).
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    check_name: str
    predicate: Column
    issue: str


def default_rules(as_of: _dt.date) -> list[Rule]:
    """The six checks with their logged names and issue texts."""
    open_, high, low, close = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return [
        Rule("null_close", close.isNull(), "Close price is NULL"),
        # least() skips NULLs, so this is the four-way OR of "price < 0".
        Rule("negative_price", F.least(open_, high, low, close) < 0,
             "One or more prices are negative"),
        Rule("negative_volume", F.col("volume") < 0, "Volume is negative"),
        Rule("high_lower_than_low", high < low, "High is lower than low"),
        Rule("future_date", F.col("price_date") > F.lit(as_of), "Price date is in the future"),
        Rule("close_outside_high_low", (close > high) | (close < low),
             "Close is outside high/low range"),
    ]


RULE_NAMES = [
    "null_close", "negative_price", "negative_volume",
    "high_lower_than_low", "future_date", "close_outside_high_low",
]


def _broken(rule: Rule) -> Column:
    return F.coalesce(rule.predicate, F.lit(False))


def breaks_any(rules: list[Rule]) -> Column:
    """Whether a bar breaks at least one of the rules."""
    return F.greatest(*[_broken(r) for r in rules])


def sound_bars(prices: DataFrame, rules: list[Rule]) -> DataFrame:
    """The bars that break none of the rules."""
    return prices.where(~breaks_any(rules))


def quality_violations(prices: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per (bar, broken rule): ticker, price_date, check_name, issue."""
    tagged = F.array_compact(F.array(*[
        F.when(_broken(r), F.struct(F.lit(r.check_name).alias("check_name"),
                                    F.lit(r.issue).alias("issue")))
        for r in rules
    ]))
    return (
        prices.select("ticker", "price_date", tagged.alias("broken"))
        .where(F.size("broken") > 0)
        .select("ticker", "price_date", F.inline("broken"))
    )


def rule_violations(prices: DataFrame, rule: Rule) -> DataFrame:
    """The violations of one rule."""
    return prices.where(_broken(rule)).select(
        "ticker", "price_date",
        F.lit(rule.check_name).alias("check_name"), F.lit(rule.issue).alias("issue"),
    )


def _summary_rows(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Unpivot one row of per-rule counts into (check_name, issues, passed)."""
    long = counts.unpivot([], [r.check_name for r in rules], "check_name", "issues")
    return long.select(
        "check_name",
        F.col("issues").cast("bigint").alias("issues"),
        (F.col("issues") == 0).alias("passed"),
    )


def quality_summary(prices: DataFrame, rules: list[Rule]) -> DataFrame:
    """Issue count per rule in one scan; passing rules are listed with 0.

    A global aggregate, so an empty table still gives one zero per rule.
    """
    counts = prices.agg(*[F.count_if(_broken(r)).alias(r.check_name) for r in rules])
    return _summary_rows(counts, rules)


def summary_from_violations(violations: DataFrame, rules: list[Rule]) -> DataFrame:
    """The same six rows counted from already computed violations."""
    counts = violations.agg(*[
        F.count_if(F.col("check_name") == F.lit(r.check_name)).alias(r.check_name)
        for r in rules
    ])
    return _summary_rows(counts, rules)


def quality_verdict(summary: DataFrame) -> DataFrame:
    """Total violations over all rules and whether that total is zero."""
    return summary.agg(F.coalesce(F.sum("issues"), F.lit(0)).cast("bigint").alias("total_issues")) \
        .select("total_issues", (F.col("total_issues") == 0).alias("is_clean"))
