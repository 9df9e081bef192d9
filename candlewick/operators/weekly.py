"""Weekly candles with the same seven indicators, for charts that span many years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.indicators import indicator_table

INDICATORS = ("sma_10", "sma_50", "sma_100", "daily_percentage", "atr", "vpt", "rsi")


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and week with at least one day; ``date`` is the week's Monday.

    Open is the first non-null open of the week, close the last non-null close.
    The bars are already partitioned by ticker, so this adds no shuffle.
    """
    def day_of(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("date"))

    return (bars.withColumn("week", F.trunc("date", "week")).groupBy("ticker", "week")
            .agg(F.count(F.lit(1)).cast("int").alias("days"),
                 F.min_by("open", day_of("open")).alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", day_of("close")).alias("close"),
                 F.sum("volume").alias("volume"))
            .withColumnRenamed("week", "date"))


def weekly_indicators(bars: DataFrame) -> DataFrame:
    """Weekly candles and their indicators; frames count weeks with bars, so ``sma_10`` covers 11 of them."""
    return indicator_table(weekly_bars(bars), keep=("days", "volume")).select(
        "ticker", F.col("date").alias("week"), "days", "open", "high", "low", "close", "volume", *INDICATORS)
