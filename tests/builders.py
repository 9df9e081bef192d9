"""Small inputs built in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.schema import BARS_SCHEMA, FEED_SCHEMA, REQUEST_LOG_SCHEMA

LOADED = dt.datetime(2025, 1, 2, 7, 1)

# A header CSV as the vendor writes it, made up for the tests: a gap up, a gap down, an unchanged
# day and a year boundary (AAA); a series that never moves (FLAT); a single
# bar (ONE); a zero close (ZERO); a missing volume and a missing close (GAP).
TINY_CSV = """,Ticker,Date,Open,High,Low,Close,Volume
0,AAA,2019-12-30,9,11,8,10,100
1,AAA,2019-12-31,12,13,11.5,12.5,200
2,AAA,2020-01-02,11,11.5,9,10,300
3,AAA,2020-01-03,10,10.5,9.5,10,400
4,AAA,2020-01-06,10,12,10,11,500
5,FLAT,2020-01-02,5,5,5,5,10
6,FLAT,2020-01-03,5,5,5,5,10
7,ONE,2020-01-02,7,9,6,8,10
8,ZERO,2020-01-02,2,2,2,2,10
9,ZERO,2020-01-03,2,2,0,0,10
10,ZERO,2020-01-06,1,4,1,4,10
11,GAP,2020-01-02,4,5,3,4,10
12,GAP,2020-01-03,4,6,4,5,
13,GAP,2020-01-06,6,7,6,,10
14,GAP,2020-01-07,6,9,6,9,10
"""


def feed_rows(csv_text: str, source_file: str = "history_s000.csv",
              ingested_at: dt.datetime = LOADED) -> list[tuple]:
    rows = []
    for line in csv_text.strip().splitlines()[1:]:
        fields = line.split(",")
        fields = [f if f != "" else None for f in fields]
        fields[0] = fields[0] or ""
        rows.append(tuple(fields) + (source_file, ingested_at))
    return rows


def feed_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_SCHEMA)


def tiny_feed(spark: SparkSession) -> DataFrame:
    return feed_df(spark, feed_rows(TINY_CSV))


def bars_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BARS_SCHEMA)


def ramp(spark: SparkSession, n: int = 120) -> DataFrame:
    start = dt.date(2020, 1, 1)
    return bars_df(spark, [("RAMP", start + dt.timedelta(days=i - 1), float(i), float(i + 1),
                            float(i - 1), float(i), 1000.0) for i in range(1, n + 1)])


def step(spark: SparkSession, n: int = 20) -> DataFrame:
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(1, n + 1):
        price = 100.0 if i == 1 else 110.0
        rows.append(("STEP", start + dt.timedelta(days=i - 1), price, price, price, price, 1000.0))
    return bars_df(spark, rows)


def request_log_df(spark: SparkSession, bodies: list[str | None], method: str = "POST",
                   path: str = "/visualize") -> DataFrame:
    at = dt.datetime(2025, 3, 1, 12, 0)
    rows = [(i + 1, at + dt.timedelta(minutes=i), method, path, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)
