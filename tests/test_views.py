"""Simple views with values worked out by hand from a small made-up feed."""

import datetime as dt

from builders import TINY_CSV, feed_df, feed_rows, tiny_feed
from candlewick.operators import cleaning, indicators
from candlewick.operators.history import pack_history
from candlewick.plans import queries


def _folder(spark, scratch):
    more = feed_rows(""",Ticker,Date,Open,High,Low,Close,Volume
0,AAA,2020-01-03,10,10.5,9.5,10.25,400
1,aaa,2020-01-03,1,1,1,1,1
2,AAA,2020/01/07,1,1,1,1,1
""", "corr.csv", dt.datetime(2025, 1, 5))
    feed_df(spark, feed_rows(TINY_CSV) + more).write.parquet(f"{scratch}/bar_feed.parquet")
    pack_history(indicators.indicator_table(cleaning.clean_bars(tiny_feed(spark)))).write.parquet(f"{scratch}/stock_store.parquet")
    return scratch


def test_index_column_tickers_and_one_ticker(spark, scratch):
    folder = _folder(spark, scratch)
    dropped = queries.drop_index_column(spark, folder)
    assert dropped.columns == ["ticker", "date", "open", "high", "low", "close", "volume", "source_file", "ingested_at"]
    assert dropped.count() == 18
    day = dt.date
    assert {tuple(r) for r in queries.distinct_tickers(spark, folder).collect()} == {
        ("AAA", 5, day(2019, 12, 30), day(2020, 1, 6)), ("aaa", 1, day(2020, 1, 3), day(2020, 1, 3)),
        ("FLAT", 2, day(2020, 1, 2), day(2020, 1, 3)), ("ONE", 1, day(2020, 1, 2), day(2020, 1, 2)),
        ("ZERO", 3, day(2020, 1, 2), day(2020, 1, 6)), ("GAP", 4, day(2020, 1, 2), day(2020, 1, 7))}
    one = queries.filter_ticker(spark, folder, "AAA").orderBy("date").collect()
    assert [(r.date, r.close) for r in one] == [(day(2019, 12, 30), 10.0), (day(2019, 12, 31), 12.5), (day(2020, 1, 2), 10.0),
                                                (day(2020, 1, 3), 10.25), (day(2020, 1, 6), 11.0)]
