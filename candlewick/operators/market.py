"""The market as a whole: a daily summary, and the trading days that tickers lack.

A calendar day with bars is one row here, so windows over all days see no more
rows than the calendar has days, however many tickers there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import by_ticker, with_prev_close, with_sma_set

# A return over more days than this says nothing about the day itself.
LONGEST_STEP = 7
BASE_LEVEL = 100.0


def market_summary(bars: DataFrame) -> DataFrame:
    """One row per day: rising, falling and unchanged tickers, those above their long average, and an index.

    A bar's return compares its close with the ticker's previous one, which must be at
    most a week old; closes that are missing or zero give none.  The index starts at 100
    and follows the plain mean of the day's returns, so all tickers weigh the same.
    """
    step = F.date_diff("date", F.lag("date").over(by_ticker()))
    p = F.col("prev_close")
    move = F.when((step <= LONGEST_STEP) & (F.col("close") != 0), F.try_divide(F.col("close") - p, p))
    moves = with_sma_set(with_prev_close(bars), (100,)).withColumn("move", move)
    days = moves.groupBy("date").agg(
        F.count("*").alias("bars"), F.count_if(F.col("move") > 0).alias("rising"),
        F.count_if(F.col("move") < 0).alias("falling"), F.count_if(F.col("move") == 0).alias("unchanged"),
        F.count_if(F.col("close") - F.col("sma_100") > F.abs("sma_100") * 1e-9).alias("above_sma_100"),
        F.avg("move").alias("mean_return"))
    growth = F.product(1 + F.coalesce("mean_return", F.lit(0.0))).over(Window.orderBy("date"))
    return days.withColumn("index_level", BASE_LEVEL * growth)


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Every day with bars: whether it is a trading day, how many came up to it, and those next to it.

    On a trading day more than half of the listed tickers have a bar.  A ticker is
    listed from its first bar to its last.
    """
    listed = bars.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    changes = listed.select(F.inline(F.array(
        F.struct(F.col("first").alias("date"), F.lit(1).alias("listed")),
        F.struct(F.date_add("last", 1).alias("date"), F.lit(-1).alias("listed"))))).withColumn("bars", F.lit(0))
    days = (changes.unionByName(bars.select("date", F.lit(0).alias("listed"), F.lit(1).alias("bars")))
            .groupBy("date").agg(F.sum("listed").alias("listed"), F.sum("bars").alias("bars")))
    order = Window.orderBy("date")
    days = days.withColumn("trading", 2 * F.col("bars") > F.sum("listed").over(order)).where("bars > 0")
    day = F.when(F.col("trading"), F.col("date"))
    return days.select(
        "date", "trading", F.count(day).over(order).alias("trading_days"),
        F.max(day).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"),
        F.min(day).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("day_after"))


def missing_bars(bars: DataFrame) -> DataFrame:
    """The runs of trading days that a regularly traded ticker lacks between its first bar and its last.

    ``bars`` needs one row per ``ticker`` and ``date``.  Tickers with bars on half of
    their trading days or fewer, such as misspelled ones, are left out.
    """
    whole = by_ticker().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = by_ticker()
    earlier = F.col("trading_days") - F.col("trading").cast("long")
    # One row per calendar day with bars is small enough for every task.
    rows = bars.select("ticker", "date").join(F.broadcast(trading_calendar(bars)), "date").withColumns({
        "earlier": earlier, "own_days": F.count_if("trading").over(whole),
        "all_days": F.last("trading_days").over(whole) - F.first(earlier).over(whole),
        "is_end": (F.col("date") == F.min("date").over(whole)) | (F.col("date") == F.max("date").over(whole))})
    # A bar on another day doesn't end a run, unless the ticker's listed time ends there.
    rows = rows.where((2 * F.col("own_days") > F.col("all_days")) & (F.col("trading") | F.col("is_end")))
    gaps = rows.withColumns({"first_missing": F.lag("day_after").over(order),
                             "missing_days": (F.col("earlier") - F.lag("trading_days").over(order)).cast("int")})
    return gaps.where("missing_days > 0").select(
        "ticker", "first_missing", F.col("day_before").alias("last_missing"), "missing_days")
