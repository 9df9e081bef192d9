"""Schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed lines: every field as the CSV delivers it, plus the loader's columns.
FEED_TEXT_COLUMNS = ["_c0", "ticker", "date", "open", "high", "low", "close", "volume"]
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("ingested_at", T.TimestampType())])

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

BARS_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS])

# The seven indicators, in the order the store keeps them.
INDICATOR_COLUMNS = ["sma_10", "sma_50", "sma_100", "daily_percentage", "atr", "vpt", "rsi"]
# Prices kept with the indicators, in the store's order.
STORED_PRICE_COLUMNS = ["open", "close", "low", "high"]
# All per-day values of an indicator row (and of a history row's lists besides dates).
VALUE_COLUMNS = INDICATOR_COLUMNS + STORED_PRICE_COLUMNS

INDICATORS_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS])

# One row per ticker: dates plus eleven aligned value lists.
HISTORY_LIST_COLUMNS = ["dates"] + VALUE_COLUMNS
HISTORY_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()),
     T.StructField("dates", T.ArrayType(T.DateType()))]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in VALUE_COLUMNS])

# A dashboard as it is kept: the days of one ticker and year, each with its position in the ticker's lists.
DASHBOARD_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("days", T.ArrayType(T.StructType(
        [T.StructField("pos", T.IntegerType()), T.StructField("date", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS])))])

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Chart panels: the price panel holds the averages and the prices; every
# other metric has a panel of its own.
PRICE_PANEL = "sma"
PRICE_PANEL_METRICS = ["sma_10", "sma_50", "sma_100", "open", "close", "low", "high"]
OWN_PANEL_METRICS = ["vpt", "rsi", "atr", "daily_percentage"]
DASHBOARD_METRICS = PRICE_PANEL_METRICS + OWN_PANEL_METRICS
