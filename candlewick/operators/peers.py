"""Tickers whose daily moves are most alike.

Each ticker's year of returns is one short row.  Tickers are dealt into blocks, and
each two blocks meet in one task, which correlates all their pairs by a few matrix
products and passes on only the best of each ticker.  So neither pairs nor pairs of
bars are ever rows of a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import in_year, with_prev_close

# Tickers of a block, on average: a year of two blocks takes about 6 MB.
BLOCK_TICKERS = 1000
# Correlations that agree in so many decimals are ties.
TIE_DECIMALS = 9
PEERS_SCHEMA = "ticker string, peer string, correlation double, common_days int, tie double"


def daily_returns(bars: DataFrame, year: int) -> DataFrame:
    """``ticker``, ``date`` and ``move``: each close relative to the ticker's previous one.

    Bars without a previous close, or where either close is missing or zero, are left out.
    """
    p = F.col("prev_close")
    move = F.when(F.col("close") != 0, F.try_divide(F.col("close") - p, p))
    moves = with_prev_close(bars).where(in_year("date", year)).select("ticker", "date", move.alias("move"))
    return moves.where(F.abs("move") < float("inf"))


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    """One line of returns per ticker, one column per day of the year; NaN where there is none."""
    values = np.full((len(rows), 367), np.nan)
    for line, (days, moves) in enumerate(zip(rows["days"], rows["moves"])):
        values[line, days] = moves
    return values


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each line of ``a`` with each of ``b`` over their common days, and the days' number.

    It is NaN where one of the two does not vary on those days.
    """
    has_a, has_b = (~np.isnan(x) for x in (a, b))
    # Sums lose the fewest digits around a usual value.
    x, y = (np.where(has, m - np.nanmedian(m, axis=1, keepdims=True), 0.0) for m, has in ((a, has_a), (b, has_b)))
    in_a, in_b = has_a.astype(float), has_b.astype(float)
    days = in_a @ in_b.T
    sum_x, sum_y, square_x, square_y = x @ in_b.T, in_a @ y.T, x ** 2 @ in_b.T, in_a @ (y ** 2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = square_x - sum_x ** 2 / days, square_y - sum_y ** 2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    varied = (square_x > 0) & (square_y > 0)
    found[~varied] = np.nan
    # Where nearly all of a sum cancels out, the pair is worked out by itself.
    for i, j in np.argwhere(varied & ((spread_x < 1e-6 * square_x) | (spread_y < 1e-6 * square_y))):
        both = has_a[i] & has_b[j]
        one, two = a[i, both], b[j, both]
        if np.ptp(one) == 0 or np.ptp(two) == 0:
            found[i, j] = np.nan
        else:
            one, two = one - one.mean(), two - two.mean()
            found[i, j] = one @ two / np.sqrt((one @ one) * (two @ two))
    return np.clip(found, -1.0, 1.0), days.astype(int)


def price_peers(bars: DataFrame, year: int, count: int = 10, least_days: int = 60) -> DataFrame:
    """The ``count`` other tickers whose returns correlate most with each ticker's in ``year``.

    Two tickers are compared over the days on which both have a return: at least
    ``least_days``, on which neither stands still.  ``bars`` needs one row per ``ticker``
    and ``date``.  Returns ``ticker``, ``rank`` (from 1), ``peer``, ``correlation`` and
    ``common_days``; ties in nine decimals go by the peer's name.  A ticker without
    peers has no rows.
    """
    def best(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["is_left"]], rows[~rows["is_left"]]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["ticker", "peer", "correlation", "common_days", "tie"])
        right = right.iloc[np.argsort([x.encode() for x in right["ticker"]])]
        names, peers = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        found, days = correlations(_matrix(left), _matrix(right))
        found[(days < least_days) | (names[:, None] == peers[None, :])] = np.nan
        tie = np.round(found, TIE_DECIMALS)
        # NaN sorts last, and a stable sort keeps ties in the order of names.
        chosen = np.argsort(-tie, axis=1, kind="stable")[:, :count]
        line = np.repeat(np.arange(len(names)), chosen.shape[1])
        column = chosen.ravel()
        kept = pd.DataFrame({"ticker": names[line], "peer": peers[column], "correlation": found[line, column],
                             "common_days": days[line, column], "tie": tie[line, column]})
        return kept[kept["tie"].notna()]

    series = daily_returns(bars, year).groupBy("ticker").agg(
        F.collect_list(F.struct(F.dayofyear("date").alias("day"), "move")).alias("moves"))
    series = series.where(F.size("moves") >= least_days).select("ticker", F.col("moves.day").alias("days"),
                                                                   F.col("moves.move").alias("moves"))
    blocks = -(-series.count() // BLOCK_TICKERS) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    sides = dealt.select("ticker", "days", "moves", F.inline(F.array(
        F.struct(F.col("own").alias("left"), F.col("other").alias("right"), F.lit(True).alias("is_left")),
        F.struct(F.col("other").alias("left"), F.col("own").alias("right"), F.lit(False).alias("is_left")))))
    found = sides.groupBy("left", "right").applyInPandas(best, PEERS_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("tie"), "peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "ticker", "rank", "peer", "correlation", "common_days")
