"""Reading the raw bar feed.

The vendor delivers CSV files with a header ``,Ticker,Date,Open,High,Low,Close,Volume``.
Every field is read as text: no schema inference, so a price like ``NaN`` or a
date like ``2013/06/12`` survives until validation decides about it.  The
loaded feed table adds ``source_file`` and ``ingested_at`` per file.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schema import FEED_SCHEMA, FEED_TEXT_COLUMNS

# Header names of the vendor CSV and the column each maps to.
CSV_HEADER_NAMES = {"": "_c0", "_c0": "_c0", "ticker": "ticker", "date": "date",
                    "open": "open", "high": "high", "low": "low", "close": "close",
                    "volume": "volume"}
# A line that names both the ticker and the date column, which no bar does.
HEADER_LINE = r'^(?=(.*,)?\s*"?ticker"?\s*(,|$))(?=(.*,)?\s*"?date"?\s*(,|$))'


def read_feed_csv(spark: SparkSession, path: str | list[str],
                  ingested_at: str | None = None) -> DataFrame:
    """Read vendor CSV files as text, binding columns by header name.

    Columns are matched to the header by name, whatever their order, and
    columns the library does not know are ignored.  Files with different headers
    can be mixed: Spark takes one header for all files of a read, so each layout
    is read on its own.  A file with lines but without a header that names ticker and
    date raises an error that names it.  ``source_file`` is the
    base name of the file each line came from; ``ingested_at`` is the given
    load time (or the read time when none is given).
    """
    header = F.when(F.lower("value").rlike(HEADER_LINE), F.col("value"))
    files = (spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.max(header).alias("header")))
    headers = [row[0] for row in files.select("header").distinct().orderBy("header").collect()]
    if None in headers:
        unknown = [row[0] for row in files.where("header is null").select("file").orderBy("file").limit(10).collect()]
        raise ValueError(f"no header with ticker and date in {', '.join(unknown)}")
    if len(headers) < 2:
        return _read_layout(spark, path, ingested_at)
    parts = [[row[0] for row in files.where(F.col("header") == x).select("file").collect()] for x in headers]
    return reduce(DataFrame.unionByName, [_read_layout(spark, part, ingested_at) for part in parts])


def _read_layout(spark: SparkSession, path: str | list[str], ingested_at: str | None) -> DataFrame:
    raw = (spark.read
           .option("header", "true")
           .option("inferSchema", "false")
           .option("mode", "PERMISSIVE")
           .csv(path))
    by_name = {}
    for name in raw.columns:
        # Spark names a column with an empty header _c<position>.
        key = "_c0" if re.fullmatch(r"_c\d+", name) else CSV_HEADER_NAMES.get(name.strip().lower())
        if key and key not in by_name:
            by_name[key] = name
    cols = [(F.col(f"`{by_name[c]}`") if c in by_name else F.lit(None)).cast("string").alias(c)
            for c in FEED_TEXT_COLUMNS]
    load_time = F.lit(ingested_at).cast("timestamp") if ingested_at else F.current_timestamp()
    return raw.select(
        *cols,
        F.col("_metadata.file_name").alias("source_file"),
        load_time.alias("ingested_at"))


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the loaded feed table (Parquet), columns bound by name with a declared text schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_SCHEMA.fieldNames())


def csv_scan(feed: DataFrame) -> DataFrame:
    """Every feed line with every field as text, repeats included, in a fixed column order."""
    return feed.select(*[F.col(c).cast("string").alias(c) for c in FEED_TEXT_COLUMNS],
                       "source_file", "ingested_at")


def drop_index_column(feed: DataFrame) -> DataFrame:
    """Remove the unnamed leading index column, if there is one."""
    return feed.drop("_c0")
