"""The seven indicators, as window expressions over each ticker's bars in date order.

The formulas are the project's own, not the textbook ones:

* a moving average of span ``n`` is the mean over this row and the ``n`` rows
  before it (``n + 1`` rows), with no warm-up: early rows average what exists;
* the daily percentage is the size of the close-to-close move, without sign,
  rounded to 3 decimals;
* ATR and the strength index use plain 15-row means, not Wilder smoothing;
* the volume price trend adds this row's term to the previous row's term only,
  it is not a running total.

Frames count rows, not calendar days.  Undefined values default to 0 as
described per function; rounding is half-up on the value's shortest decimal
form, which is what Spark's ``round`` does for doubles.

Every function adds columns to a DataFrame of bars and computes what it needs
(for example the previous close) when it is missing.  All windows share one
partitioning (ticker) and one ordering (date), so the full indicator table is
one shuffle, one sort and two window operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.schema import INDICATORS_SCHEMA

SMA_SPANS = (10, 50, 100)
ATR_SPAN = 14
RSI_SPAN = 14


def by_ticker(key: str = "ticker", order: str = "date") -> WindowSpec:
    """Each ticker's rows in date order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(span: int, key: str = "ticker", order: str = "date") -> WindowSpec:
    """This row and the ``span`` rows before it."""
    return by_ticker(key, order).rowsBetween(-span, Window.currentRow)


def _zero_if_null(value: Column) -> Column:
    # Adding 0.0 also turns a negative zero into zero.
    return F.coalesce(value, F.lit(0.0)) + F.lit(0.0)


def fill_null_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace null and NaN with 0 in the named numeric columns only.

    The fill is always scoped: a blanket fill would also turn a missing price
    into a zero price, which the indicators would then read as a real print.
    """
    return df.na.fill(0.0, subset=columns)


def with_prev_close(df: DataFrame) -> DataFrame:
    """Add ``prev_close``: the close of the ticker's previous bar; null on its first bar."""
    if "prev_close" in df.columns:
        return df
    return df.withColumn("prev_close", F.lag("close").over(by_ticker()))


def with_moving_average(df: DataFrame, column: str, span: int,
                        name: str = "moving_avg") -> DataFrame:
    """Add the mean of the non-null values of ``column`` over this row and the ``span`` before it."""
    return df.withColumn(name, F.avg(column).over(trailing(span)))


def with_sma_set(df: DataFrame, spans: tuple[int, ...] = SMA_SPANS) -> DataFrame:
    """Add ``sma_<n>`` moving averages of close for each span (11, 51 and 101 rows by default)."""
    return df.withColumns({f"sma_{n}": F.avg("close").over(trailing(n)) for n in spans})


def with_daily_percentage(df: DataFrame) -> DataFrame:
    """Add ``daily_percentage``: |close - p| / p * 100, 3 decimals; 0 when undefined or p is 0."""
    df = with_prev_close(df)
    move = F.abs(F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")))
    return df.withColumn("daily_percentage", _zero_if_null(F.round(move * 100, 3)))


def with_true_range(df: DataFrame) -> DataFrame:
    """Add ``true_range``: the largest of high - low, |high - p|, |low - p| and 0, skipping nulls."""
    df = with_prev_close(df)
    p = F.col("prev_close")
    return df.withColumn("true_range", F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - p), F.abs(F.col("low") - p),
        F.lit(0.0)))


def with_atr(df: DataFrame, span: int = ATR_SPAN) -> DataFrame:
    """Add ``atr``: plain mean of the true range over this row and the ``span`` before it."""
    if "true_range" not in df.columns:
        df = with_true_range(df)
    return df.withColumn("atr", F.avg("true_range").over(trailing(span)))


def with_gain_loss(df: DataFrame) -> DataFrame:
    """Add ``change`` (close - p, 0 if undefined), ``gain`` = max(change, 0), ``loss`` = min(change, 0)."""
    df = with_prev_close(df)
    change = _zero_if_null(F.col("close") - F.col("prev_close"))
    return (df.withColumn("change", change)
            .withColumn("gain", F.greatest(F.col("change"), F.lit(0.0)))
            .withColumn("loss", F.least(F.col("change"), F.lit(0.0))))


def with_avg_gain_loss(df: DataFrame, span: int = RSI_SPAN) -> DataFrame:
    """Add ``avg_gain`` and ``avg_loss``: plain means over this row and the ``span`` before it."""
    if "gain" not in df.columns:
        df = with_gain_loss(df)
    frame = trailing(span)
    return df.withColumns({"avg_gain": F.avg("gain").over(frame),
                           "avg_loss": F.avg("loss").over(frame)})


def with_rsi(df: DataFrame, span: int = RSI_SPAN) -> DataFrame:
    """Add ``rsi``: 100 * G / (G + |L|) to 4 decimals; 0 when nothing moved in the frame."""
    if "avg_gain" not in df.columns:
        df = with_avg_gain_loss(df, span)
    strength = F.try_divide(F.lit(100.0) * F.col("avg_gain"),
                            F.col("avg_gain") + F.abs(F.col("avg_loss")))
    return fill_null_zero(df.withColumn("rsi", F.round(strength, 4)), ["rsi"])


def with_vpt_term(df: DataFrame) -> DataFrame:
    """Add ``vpt_term``: volume * (close - p) / p, multiplied before dividing; 0 when undefined."""
    df = with_prev_close(df)
    term = F.try_divide(F.col("volume") * (F.col("close") - F.col("prev_close")), F.col("prev_close"))
    return df.withColumn("vpt_term", _zero_if_null(term))


def with_vpt(df: DataFrame) -> DataFrame:
    """Add ``vpt``: this row's term plus the previous row's term (just its own on the first row)."""
    if "vpt_term" not in df.columns:
        df = with_vpt_term(df)
    prev_term = F.lag("vpt_term").over(by_ticker())
    return df.withColumn("vpt", F.when(prev_term.isNull(), F.col("vpt_term"))
                         .otherwise(F.col("vpt_term") + prev_term))


def indicator_table(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All seven indicators with the day's prices, for every ticker and day.

    ``bars`` holds one row per ticker and day (``ticker``, ``date``, ``open``,
    ``high``, ``low``, ``close``, ``volume``).  Indicators see each ticker's
    whole history.  The steps are grouped so that the plan has two window
    operators: the first computes the previous close and the moving averages
    of close, the second the 15-row means and the previous VPT term, from
    per-day inputs computed in one projection between them.  Columns named in
    ``keep`` are passed through.
    """
    ordered = by_ticker()
    df = bars.withColumns({"prev_close": F.lag("close").over(ordered),
                           **{f"sma_{n}": F.avg("close").over(trailing(n)) for n in SMA_SPANS}})
    p = F.col("prev_close")
    change = _zero_if_null(F.col("close") - p)
    df = df.withColumns({
        "daily_percentage": _zero_if_null(F.round(F.abs(F.try_divide(F.col("close") - p, p)) * 100, 3)),
        "true_range": F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - p),
                                 F.abs(F.col("low") - p), F.lit(0.0)),
        "gain": F.greatest(change, F.lit(0.0)),
        "loss": F.least(change, F.lit(0.0)),
        "vpt_term": _zero_if_null(F.try_divide(F.col("volume") * (F.col("close") - p), p)),
    })
    df = df.withColumns({"atr": F.avg("true_range").over(trailing(ATR_SPAN)),
                         "avg_gain": F.avg("gain").over(trailing(RSI_SPAN)),
                         "avg_loss": F.avg("loss").over(trailing(RSI_SPAN)),
                         "_prev_term": F.lag("vpt_term").over(ordered)})
    strength = F.try_divide(F.lit(100.0) * F.col("avg_gain"),
                            F.col("avg_gain") + F.abs(F.col("avg_loss")))
    df = df.withColumns({
        "rsi": _zero_if_null(F.round(strength, 4)),
        "vpt": F.when(F.col("_prev_term").isNull(), F.col("vpt_term"))
                .otherwise(F.col("vpt_term") + F.col("_prev_term")),
    })
    return df.select(*INDICATORS_SCHEMA.fieldNames(), *keep)


def latest_indicators(indicators: DataFrame) -> DataFrame:
    """Each ticker's row with its latest date.

    The last row is found with a look-ahead in the same window as the
    indicators, so it costs no extra shuffle or aggregation.
    """
    next_day = F.lead("date").over(by_ticker())
    return (indicators.withColumn("_next_day", next_day)
            .where(F.col("_next_day").isNull()).drop("_next_day"))


def year_range(year: int) -> tuple[str, str]:
    """First and last day of a calendar year, as literals a Parquet scan can push down."""
    return f"{year:04d}-01-01", f"{year:04d}-12-31"


def in_year(date_col: str, year: int) -> Column:
    """True for dates inside the calendar year (a range, so it can be pushed down)."""
    first, last = year_range(year)
    return F.col(date_col).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
