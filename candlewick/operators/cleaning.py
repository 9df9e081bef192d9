"""Validation, typing and de-duplication of feed lines.

A feed line is valid when it has a non-empty ticker and a date that is a real
calendar day written exactly ``yyyy-MM-dd``.  Valid lines are typed; invalid
ones are quarantined with a reason.  Among valid lines for the same ticker and
day the latest load wins (latest ``ingested_at``, then greatest
``source_file``, then greatest line number), so corrections replace the
original print and double loads collapse.

Scale: exact copies of a line (double loads) are first collapsed with a hash
aggregate, which pre-aggregates on the map side and spreads the copies of
one hot ticker or file over all tasks.  Choosing the latest version then runs
in the same hash partitioning by ticker and the same sort as the indicator
windows, so cleaning and all indicators cost two shuffles.  After the
collapse a ticker holds one row per distinct delivered version of a day, and
after de-duplication one row per trading day, so a window partition is
bounded by the calendar (about 250 rows a year) and the handful of
corrections, not by the size of the feed or the number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import has_ticker, is_iso_date, line_number, parse_decimal
from candlewick.schema import PRICE_COLUMNS

MISSING_TICKER = "missing_ticker"
BAD_DATE = "bad_date"


def typed_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with its validity, rejection reason and parsed values."""
    ticker_ok = has_ticker(F.col("ticker"))
    date_ok = is_iso_date(F.col("date"))
    return feed.select(
        "ticker",
        F.col("date").alias("date_text"),
        F.when(ticker_ok & date_ok, F.to_date(F.col("date"), "yyyy-MM-dd")).alias("date"),
        *[parse_decimal(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "source_file",
        line_number(F.col("_c0")).alias("line"),
        "ingested_at",
        (ticker_ok & date_ok).alias("valid"),
        F.when(~ticker_ok, F.lit(MISSING_TICKER)).when(~date_ok, F.lit(BAD_DATE)).alias("reason"),
    )


def cast_bars(feed: DataFrame) -> DataFrame:
    """Valid feed lines, typed; repeats and several versions of a day are all kept."""
    return (typed_lines(feed).where("valid")
            .select("ticker", "date", *PRICE_COLUMNS, "source_file", "line"))


def valid_tickers(feed: DataFrame) -> DataFrame:
    """Tickers with at least one valid line, which are exactly the tickers with clean bars.

    Only the ticker and date text are read, and the ``distinct`` is
    pre-aggregated on the map side, so this costs far less than the bars.
    """
    return (feed.where(has_ticker(F.col("ticker")) & is_iso_date(F.col("date")))
            .select("ticker").distinct())


def valid_days(feed: DataFrame) -> DataFrame:
    """The (ticker, date) pairs that have a clean bar, from the valid lines alone.

    Every valid line yields the bar of its ticker and day, so these are the
    keys of the clean bars; counting them per ticker needs no choice between
    versions, hence no shuffle by ticker, sort or window.
    """
    return (feed.where(has_ticker(F.col("ticker")) & is_iso_date(F.col("date")))
            .select("ticker", F.to_date(F.col("date"), "yyyy-MM-dd").alias("date")).distinct())


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed lines that cannot become bars, once per (source_file, line), with the reason.

    Exact repeats of a line are identical in every column, so a plain
    ``distinct`` collapses them with a hash aggregate (partial aggregation on
    the map side).
    """
    return (typed_lines(feed).where(~F.col("valid"))
            .select("source_file", "line", "ticker", F.col("date_text").alias("date"), "reason")
            .distinct())


def _version_order() -> list:
    return [F.col("ingested_at").desc(), F.col("source_file").desc(), F.col("line").desc()]


def clean_bars(feed: DataFrame, partitions: int | None = None,
               collapse_copies: bool = True) -> DataFrame:
    """One bar per ticker and day: the latest loaded version of each valid line.

    ``partitions`` fixes the number of hash partitions by ticker (for example
    to match the store's buckets); by default Spark chooses.  The de-duplication
    window is partitioned by ticker and ordered by date and load order, which
    is also the order the indicator windows need, so they add no shuffle or
    sort of their own.  ``collapse_copies`` first removes exact copies of a
    line with a hash aggregate; turning it off saves that shuffle for a feed
    known to carry few copies.
    """
    lines = typed_lines(feed).where("valid")
    if collapse_copies:
        # Prices and volume are no keys here, so a query that needs one of them reads only that one.
        lines = lines.dropDuplicates(["source_file", "line", "ticker", "date", "ingested_at"])
    if partitions:
        lines = lines.repartition(partitions, "ticker")
    order = Window.partitionBy("ticker").orderBy(F.col("date"), *_version_order())
    first_of_day = F.lag("date").over(order)
    kept = lines.withColumn("_prev_day", first_of_day).where(
        F.col("_prev_day").isNull() | (F.col("_prev_day") != F.col("date")))
    return kept.select("ticker", "date", *PRICE_COLUMNS)


def bar_versions(feed: DataFrame) -> DataFrame:
    """Ticker-days delivered in more than one distinct line, and which line is kept."""
    lines = (typed_lines(feed).where("valid")
             .select("ticker", "date", "source_file", "line", "ingested_at", "close")
             .distinct())
    by_day = Window.partitionBy("ticker", "date")
    ranked = Window.partitionBy("ticker", "date").orderBy(*_version_order())
    null_closes = F.sum(F.col("close").isNull().cast("int")).over(by_day)
    closes_differ = ((F.max("close").over(by_day) != F.min("close").over(by_day))
                     | ((null_closes > 0) & (null_closes < F.col("versions"))))
    return (lines
            .withColumn("versions", F.count(F.lit(1)).over(by_day).cast("int"))
            .where(F.col("versions") > 1)
            .withColumn("first_ingested", F.min("ingested_at").over(by_day))
            .withColumn("last_ingested", F.max("ingested_at").over(by_day))
            .withColumn("close_changed", F.coalesce(closes_differ, F.lit(False)))
            .withColumn("_rank", F.row_number().over(ranked))
            .where(F.col("_rank") == 1)
            .select("ticker", "date", "versions",
                    F.col("source_file").alias("kept_file"),
                    F.col("line").alias("kept_line"),
                    "first_ingested", "last_ingested", "close_changed"))


def load_audit(feed: DataFrame) -> DataFrame:
    """Per loaded file: lines, distinct lines, valid and rejected lines, repeats, tickers, date range.

    Distinct lines are counted in two aggregation steps (first by file and
    line, then by file), so one huge bulk file is spread over many tasks and
    pre-aggregated on the map side instead of being counted in one task.
    """
    per_line = (typed_lines(feed).groupBy("source_file", "line")
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.max("ingested_at").alias("_ingested"),
                     F.max(F.col("valid").cast("int")).alias("_valid"),
                     F.max(F.when(F.col("valid"), F.col("date"))).alias("_date"),
                     F.max(F.when(F.col("valid"), F.col("ticker"))).alias("_ticker")))
    return (per_line.groupBy("source_file")
            .agg(F.max("_ingested").alias("ingested_at"),
                 F.sum("_copies").alias("lines"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 F.sum("_valid").alias("valid_lines"),
                 F.count_distinct("_ticker").alias("tickers"),
                 F.min("_date").alias("min_date"),
                 F.max("_date").alias("max_date"))
            .select("source_file", "ingested_at",
                    F.col("lines").cast("bigint").alias("lines"),
                    F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
                    F.col("valid_lines").cast("bigint").alias("valid_lines"),
                    (F.col("distinct_lines") - F.col("valid_lines")).cast("bigint").alias("rejected_lines"),
                    (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("repeated_lines"),
                    F.col("tickers").cast("bigint").alias("tickers"),
                    "min_date", "max_date"))
