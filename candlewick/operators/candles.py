"""Candle classification for the price chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UP, DOWN, FLAT = "up", "down", "flat"


def direction(open_col: str = "open", close_col: str = "close") -> Column:
    """'up' if close > open, 'down' if open > close, 'flat' if equal, null if either is null."""
    o, c = F.col(open_col), F.col(close_col)
    return F.when(c > o, F.lit(UP)).when(o > c, F.lit(DOWN)).when(o == c, F.lit(FLAT))


def candle_direction(bars: DataFrame) -> DataFrame:
    """Bars with their candle direction; a flat day keeps its wick and has no body."""
    return bars.select("ticker", "date", "open", "high", "low", "close",
                       direction().alias("direction"))


def direction_counts(bars: DataFrame) -> DataFrame:
    """Per ticker and calendar year: all days and the rising, falling, flat and unknown ones."""
    d = direction()
    return (bars.groupBy("ticker", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count(F.when(d == UP, 1)).alias("up"),
                 F.count(F.when(d == DOWN, 1)).alias("down"),
                 F.count(F.when(d == FLAT, 1)).alias("flat"),
                 F.count(F.when(d.isNull(), 1)).alias("unknown")))
