"""Named queries over a folder of tables.

Each function takes a session and a folder holding ``bar_feed.parquet``,
``request_log.parquet`` and ``stock_store.parquet`` and returns a DataFrame.
Parameters (the ticker, the year, the metric) default to the values the
dashboards are most often opened with and can be passed explicitly.

Jobs that write tables (ingest, store build and refresh) write them below the
session's shared checkpoint folder, each run in a new sub-folder, and return
the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import (cache, candles, cleaning, corrections, history, indicators, market, peers,
                                  screens, weekly)
from candlewick.operators.indicators import in_year
from candlewick.schema import HISTORY_SCHEMA, INDICATORS_SCHEMA
from candlewick.session import new_work_dir
from candlewick.sources import feed as feed_source

TICKER = "XQZA"
STORE_YEAR = 2023
FEED_YEAR = 2025
ALL_TICKERS_YEAR = 2024
METRIC = "rsi"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_source.read_feed_table(spark, f"{folder}/bar_feed.parquet")


def stock_store(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/stock_store.parquet")


def bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars: one per ticker and day, the latest loaded version."""
    return cleaning.clean_bars(feed(spark, folder))


def indicator_rows(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_table(bars(spark, folder))


# Reading and cleaning the feed -------------------------------------------------

def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feed_source.csv_scan(feed(spark, folder))


def drop_index_column(spark: SparkSession, folder: str) -> DataFrame:
    return feed_source.drop_index_column(feed(spark, folder))


def cast_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_bars(feed(spark, folder))


def bars_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine(feed(spark, folder))


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.bar_versions(feed(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.load_audit(feed(spark, folder))


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return (cleaning.valid_days(feed(spark, folder)).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def filter_ticker(spark: SparkSession, folder: str, ticker: str = TICKER) -> DataFrame:
    return bars(spark, folder).where(F.col("ticker") == F.lit(ticker))


def candle_direction(spark: SparkSession, folder: str) -> DataFrame:
    return candles.candle_direction(bars(spark, folder))


def direction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return candles.direction_counts(bars(spark, folder))


# Indicators ---------------------------------------------------------------------

def prev_close(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_prev_close(bars(spark, folder)).select("ticker", "date", "close", "prev_close")


def moving_average(spark: SparkSession, folder: str, column: str = "volume",
                   span: int = 20) -> DataFrame:
    return (indicators.with_moving_average(bars(spark, folder), column, span)
            .select("ticker", "date", "moving_avg"))


def sma_set(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_sma_set(bars(spark, folder)).select(
        "ticker", "date", "sma_10", "sma_50", "sma_100")


def daily_percentage(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_daily_percentage(bars(spark, folder)).select(
        "ticker", "date", "close", "prev_close", "daily_percentage")


def true_range(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_true_range(bars(spark, folder)).select(
        "ticker", "date", "high", "low", "prev_close", "true_range")


def atr(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_atr(bars(spark, folder)).select("ticker", "date", "atr")


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_gain_loss(bars(spark, folder)).select(
        "ticker", "date", "change", "gain", "loss")


def avg_gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_avg_gain_loss(bars(spark, folder)).select(
        "ticker", "date", "avg_gain", "avg_loss")


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_rsi(bars(spark, folder)).select("ticker", "date", "rsi")


def vpt_term(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_vpt_term(bars(spark, folder)).select("ticker", "date", "vpt_term")


def vpt(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_vpt(bars(spark, folder)).select("ticker", "date", "vpt")


def indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_rows(spark, folder)


def ticker_year_indicators(spark: SparkSession, folder: str, ticker: str = TICKER,
                           year: int = FEED_YEAR) -> DataFrame:
    """One ticker's indicators for one year, computed over its whole history first."""
    rows = indicators.indicator_table(
        bars(spark, folder).where(F.col("ticker") == F.lit(ticker)))
    return rows.where(in_year("date", year))


def filter_year(spark: SparkSession, folder: str, year: int = ALL_TICKERS_YEAR) -> DataFrame:
    return indicator_rows(spark, folder).where(in_year("date", year))


def latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.latest_indicators(indicator_rows(spark, folder)).select(
        *INDICATORS_SCHEMA.fieldNames())


def bad_prints(spark: SparkSession, folder: str) -> DataFrame:
    return screens.bad_prints(bars(spark, folder))


def rsi_signals(spark: SparkSession, folder: str) -> DataFrame:
    return screens.rsi_signals(indicator_rows(spark, folder))


def crossover_trades(spark: SparkSession, folder: str) -> DataFrame:
    return screens.crossover_trades(indicator_rows(spark, folder))


def weekly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_indicators(bars(spark, folder))


# Histories and the store ------------------------------------------------------------

def column_series(spark: SparkSession, folder: str, column: str = "close") -> DataFrame:
    return history.column_series(bars(spark, folder), column)


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    return history.store_audit(stock_store(spark, folder))


def store_lookup(spark: SparkSession, folder: str, ticker: str = TICKER) -> DataFrame:
    return stock_store(spark, folder).where(F.col("ticker") == F.lit(ticker))


def unpack_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.unpack_history(stock_store(spark, folder))


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: tickers that rose and fell, those above their long average, and an equally weighted index."""
    return market.market_summary(bars(spark, folder))


def price_peers(spark: SparkSession, folder: str, year: int = FEED_YEAR) -> DataFrame:
    """The ten tickers whose daily returns over a year were most like each ticker's."""
    return peers.price_peers(bars(spark, folder), year)


def missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days missing from the tickers' histories, to be asked for."""
    return market.missing_bars(cleaning.valid_days(feed(spark, folder)))


# Dashboard views ------------------------------------------------------------------------


# Requests ------------------------------------------------------------------------------
