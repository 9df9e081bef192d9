"""Screens over the clean bars and the indicators.

``bad_prints`` flags bars whose values look wrong even though the line was
valid: a zero or missing close, high below low (swapped by the vendor), a
zero volume, or missing prices.  Indicators computed over such bars are
suspect, so the list is worth checking before the store is refreshed.

``rsi_signals`` is the classic strength-index screen on each ticker's latest
day: at or above 70 is overbought, at or below 30 oversold.  With this
project's 15-row plain-mean index the first days of a listing read 0 and are
left out (a ticker needs 15 bars before its index is a full-frame value).  So
is a ticker whose close did not move in the frame: its index is 0 by definition.

``crossover_trades`` tests a rule on the two shorter averages of the price chart:
buy after the short one has risen above the middle one, sell after it has fallen below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import RSI_SPAN, by_ticker

OVERBOUGHT = 70.0
OVERSOLD = 30.0


def bad_prints(bars: DataFrame) -> DataFrame:
    """One row per clean bar with at least one issue, the issues as a sorted list."""
    checks = {
        "zero_close": F.col("close") == 0,
        "missing_close": F.col("close").isNull(),
        "high_below_low": F.col("high") < F.col("low"),
        "zero_volume": F.col("volume") == 0,
        "missing_price": (F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()),
    }
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return (bars.select("ticker", "date", "open", "high", "low", "close", "volume",
                        F.array_sort(issues).alias("issues"))
            .where(F.size("issues") > 0))


def rsi_signals(indicators: DataFrame, overbought: float = OVERBOUGHT,
                oversold: float = OVERSOLD) -> DataFrame:
    """Tickers whose latest full-frame strength index is overbought or oversold."""
    w = by_ticker()
    change = F.abs(F.col("close") - F.lag("close").over(w))
    latest = (indicators
              .withColumn("_change", change)
              .withColumn("_moved", F.max("_change").over(w.rowsBetween(-RSI_SPAN, 0)) > 0)
              .withColumn("_row", F.row_number().over(w))
              .withColumn("_next_day", F.lead("date").over(w))
              .where(F.col("_next_day").isNull() & (F.col("_row") > RSI_SPAN) & F.col("_moved")))
    signal = (F.when(F.col("rsi") >= overbought, F.lit("overbought"))
              .when(F.col("rsi") <= oversold, F.lit("oversold")))
    return (latest.select("ticker", "date", "close", "rsi", signal.alias("signal"))
            .where(F.col("signal").isNotNull()))


def crossover_trades(indicators: DataFrame) -> DataFrame:
    """One row per purchase: its day and open, those of the sale if there was one, and the return.

    Averages closer than a billionth count as equal and keep the earlier state.  An
    order is filled at the open of the ticker's next day; one on the last day is not.
    """
    w = by_ticker()
    gap = F.col("sma_10") - F.col("sma_50")
    side = F.when(F.abs(gap) > F.abs("sma_50") * 1e-9, gap > 0)
    orders = (indicators.select("ticker", "date", "open", side.alias("_side"))
              .withColumn("_above", F.last("_side", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_turned", F.col("_above") != F.lag("_above").over(w))
              .withColumn("_buys", F.when(F.lag("_turned").over(w), F.lag("_above").over(w)))
              .where(F.col("_buys").isNotNull()))
    trades = orders.withColumns({"exit_date": F.lead("date").over(w), "exit_open": F.lead("open").over(w)}).where("_buys")
    return trades.select("ticker", F.col("date").alias("entry_date"), F.col("open").alias("entry_open"),
                         "exit_date", "exit_open",
                         (F.try_divide("exit_open", "open") - 1).alias("trade_return"))
