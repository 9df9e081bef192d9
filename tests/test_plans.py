from pyspark.sql import functions as F

from builders import tiny_feed
from candlewick.operators import cleaning, indicators
from candlewick.sources.feed import read_feed_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_windows_share_the_cleaning_sort(spark):
    plan = _plan(indicators.indicator_table(cleaning.clean_bars(tiny_feed(spark), collapse_copies=False)))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
    assert plan.count("Window [") == 3


def test_ticker_filter_reaches_the_scan(spark, scratch):
    tiny_feed(spark).write.parquet(f"{scratch}/feed")
    bars = cleaning.clean_bars(read_feed_table(spark, f"{scratch}/feed"))
    plan = _plan(indicators.indicator_table(bars).where(F.col("ticker") == "AAA"))
    assert "EqualTo(ticker,AAA)" in plan


def test_strength_index_reads_only_the_close(spark, scratch):
    tiny_feed(spark).write.parquet(f"{scratch}/narrow")
    rows = indicators.with_rsi(cleaning.clean_bars(read_feed_table(spark, f"{scratch}/narrow"))).select("ticker", "date", "rsi")
    scan = next(x for x in _plan(rows).splitlines() if "ReadSchema" in x)
    read = scan[scan.index("ReadSchema"):]
    assert "close" in read and not any(c in read for c in ("open", "high", "low:", "volume"))
