"""Replacing stored bars that break a quality rule with what the vendor landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.feed import (
    ARRIVAL_ORDER, FEED_PRICES, adjust_prices, coerce_price_date, coerce_price_types, first_write_wins,
)
from tickerlake.operators.quality import Rule, breaks_any, sound_bars
from tickerlake.schemas import BAR_COLUMNS, DAILY_PRICES, PRICE_KEY

REPAIRABLE = ["open", "high", "low", "close", "volume"]


def first_sound_bars(feed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per ticker and day, the first landed bar that breaks no rule, adjusted and typed.

    Sound bars come before broken ones, whenever these arrived, and days without
    a sound bar are dropped at the end. A filter before the choice would be moved
    below the typing, which would then run anew for every price that a rule names.
    """
    typed = coerce_price_types(adjust_prices(coerce_price_date(feed)), FEED_PRICES)
    dated = typed.where(F.col("price_date").isNotNull()).select(*BAR_COLUMNS, *ARRIVAL_ORDER)
    first = first_write_wins(dated.withColumn("_broken", breaks_any(rules)), order=["_broken", *ARRIVAL_ORDER])
    return sound_bars(first, rules).select(*BAR_COLUMNS)


def with_replacements(prices: DataFrame, replacements: DataFrame, rules: list[Rule]) -> DataFrame:
    """The stored bars, those that break a rule with the values of their replacement.

    ``repaired`` tells which were changed. A bar is replaced whole, NULLs
    included, and keeps its load time. ``replacements`` has one bar per key.
    """
    found = replacements.select(*PRICE_KEY, F.struct(*REPAIRABLE).alias("_new"))
    matched = prices.join(found, on=PRICE_KEY, how="left").withColumn(
        "repaired", breaks_any(rules) & F.col("_new").isNotNull())
    values = {c: F.when(F.col("repaired"), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in REPAIRABLE}
    return matched.withColumns(values).select(*DAILY_PRICES.fieldNames(), "repaired")
