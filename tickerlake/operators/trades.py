"""Trading rules tested on the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.decimals import rounded_return_pct
from tickerlake.settings import LONG_WINDOW, SHORT_WINDOW


def crossover_trades(prices: DataFrame) -> DataFrame:
    """The trades of holding a ticker while its short moving average is above the long one.

    ``prices`` holds sound bars. A trade is entered and left at the close of the
    bar after the one where the averages cross, so it uses only what was known.
    Averages are compared exactly. An open trade has no exit and is valued at
    the last close. The series is sorted once; only the few bars where something
    is bought or sold go on from there.
    """
    by_date = Window.partitionBy("ticker").orderBy("price_date", "close")
    short, long = (F.sum("close").over(by_date.rowsBetween(1 - rows, Window.currentRow)) for rows in (SHORT_WINDOW, LONG_WINDOW))
    signal = (F.col("bar") >= LONG_WINDOW) & (short * LONG_WINDOW > long * SHORT_WINDOW)
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    signals = (
        prices.select("ticker", "price_date", "close", F.row_number().over(by_date).alias("bar"))
        .withColumns({"on": signal, "last_bar": F.max("bar").over(whole), "last_close": F.last("close").over(whole)})
        .withColumns({"held": F.lag("on", 1, False).over(by_date), "held_before": F.lag("on", 2, False).over(by_date)})
    )
    turns = signals.where("held <> held_before")
    exit_ = F.lead(F.struct("price_date", "close", "bar")).over(by_date)  # entries and exits take turns
    trades = turns.withColumn("exit", exit_).where("held")
    close = F.coalesce("exit.close", "last_close")
    return trades.select(
        "ticker", F.col("price_date").alias("entry_date"), F.col("close").alias("entry_close"),
        F.col("exit.price_date").alias("exit_date"), F.col("exit.close").alias("exit_close"),
        (F.coalesce("exit.bar", "last_bar") - F.col("bar")).cast("bigint").alias("bars_held"),
        rounded_return_pct(close, F.col("close")).alias("return_pct"))
