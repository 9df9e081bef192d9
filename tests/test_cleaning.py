import datetime as dt

from pyspark.sql import functions as F

from builders import LOADED, feed_df
from candlewick.operators import cleaning
from candlewick.sources import feed as feed_source

LATER = LOADED + dt.timedelta(days=30)

# Made-up feed lines with the kinds of dirt a vendor file carries.
DIRTY = [
    ("0", "AAA", "2020-01-02", " 10.5 ", "11", "10", "10.25", "100", "history_s000.csv", LOADED),
    ("1", "AAA", "2020-01-03", "NaN", "n/a", "", None, "1632003.0", "history_s000.csv", LOADED),
    ("2", "AAA", "2020-01-06", "1e999", "0x10", "1d", "+.5", "1.5E2", "history_s000.csv", LOADED),
    ("3", "AAA", "2013/06/12", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("4", "AAA", "13-04-2011", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("5", "AAA", "20110413", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("6", "AAA", "2019-02-30", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("7", "AAA", "0000-00-00", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("8", "AAA", None, "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("9", None, "2020-01-02", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("10", "", "2020-01-02", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("11", "aaa", "2020-01-02", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("12", "AAA ", "2020-01-02", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    ("13", "AAA", "2020-01-07\n", "1", "1", "1", "1", "1", "history_s000.csv", LOADED),
    # an exact double load of line 0
    ("0", "AAA", "2020-01-02", " 10.5 ", "11", "10", "10.25", "100", "history_s000.csv", LOADED),
    # a correction of 2020-01-02 in a later file
    ("0", "AAA", "2020-01-02", "10.5", "11", "10", "10.75", "100", "corr_20250201_s000.csv", LATER),
]


def test_prices_parse_only_plain_finite_decimals(spark):
    rows = {(r["date"], r["line"]): r for r in cleaning.cast_bars(feed_df(spark, DIRTY)).collect()
            if r["source_file"] == "history_s000.csv"}
    first = rows[(dt.date(2020, 1, 2), 0)]
    assert (first["open"], first["close"], first["volume"]) == (10.5, 10.25, 100.0)
    dirty = rows[(dt.date(2020, 1, 3), 1)]
    assert (dirty["open"], dirty["high"], dirty["low"], dirty["close"]) == (None, None, None, None)
    assert dirty["volume"] == 1632003.0
    odd = rows[(dt.date(2020, 1, 6), 2)]
    assert (odd["open"], odd["high"], odd["low"], odd["close"], odd["volume"]) == (None, None, None, 0.5, 150.0)


def test_invalid_lines_are_quarantined_with_reason(spark):
    q = {r["line"]: r["reason"] for r in cleaning.quarantine(feed_df(spark, DIRTY)).collect()}
    assert q == {3: "bad_date", 4: "bad_date", 5: "bad_date", 6: "bad_date", 7: "bad_date",
                 8: "bad_date", 9: "missing_ticker", 10: "missing_ticker", 13: "bad_date"}


def test_valid_and_quarantined_lines_account_for_every_line(spark):
    feed = feed_df(spark, DIRTY)
    distinct = feed.select("source_file", "_c0").distinct().count()
    valid = cleaning.cast_bars(feed).select("source_file", "line").distinct().count()
    assert valid + cleaning.quarantine(feed).count() == distinct


def test_latest_version_wins_and_repeats_collapse(spark):
    bars = cleaning.clean_bars(feed_df(spark, DIRTY))
    aaa = {r["date"]: r for r in bars.where(F.col("ticker") == "AAA").collect()}
    assert aaa[dt.date(2020, 1, 2)]["close"] == 10.75
    assert bars.groupBy("ticker", "date").count().where("count > 1").count() == 0
    tickers = {r["ticker"] for r in bars.select("ticker").distinct().collect()}
    assert tickers == {"AAA", "aaa", "AAA "}


def test_tie_on_load_time_goes_to_greater_file_then_line(spark):
    rows = [("5", "T", "2020-01-02", "1", "1", "1", "1", "1", "eod_a.csv", LOADED),
            ("3", "T", "2020-01-02", "1", "1", "1", "2", "1", "eod_b.csv", LOADED),
            ("9", "T", "2020-01-02", "1", "1", "1", "3", "1", "eod_b.csv", LOADED),
            ("10", "T", "2020-01-02", "1", "1", "1", "4", "1", "eod_b.csv", LOADED)]
    bars = cleaning.clean_bars(feed_df(spark, rows)).collect()
    assert [r["close"] for r in bars] == [4.0]
    versions = cleaning.bar_versions(feed_df(spark, rows)).collect()
    assert [(v["versions"], v["kept_file"], v["kept_line"], v["close_changed"]) for v in versions] == \
        [(4, "eod_b.csv", 10, True)]


def test_load_audit_counts(spark):
    audit = {r["source_file"]: r for r in cleaning.load_audit(feed_df(spark, DIRTY)).collect()}
    hist = audit["history_s000.csv"]
    assert (hist["lines"], hist["distinct_lines"], hist["repeated_lines"]) == (15, 14, 1)
    assert hist["valid_lines"] + hist["rejected_lines"] == hist["distinct_lines"]
    assert hist["rejected_lines"] == 9
    assert hist["tickers"] == 3


def test_csv_read_binds_columns_by_name(spark, scratch):
    path = f"{scratch}/eod_20250103_s000.csv"
    with open(path, "w") as f:
        f.write("Close,Ticker,,Date,Volume,Open,High,Low,Extra\n")
        f.write(" 10.5,AAA,0,2020-01-02,100,10,11,9,zzz\n")
        f.write("NaN,AAA,1,2020-01-03,,10,11,9,zzz\n")
    rows = feed_source.read_feed_csv(spark, path, ingested_at="2025-01-03 07:01:00").collect()
    first = [r for r in rows if r["_c0"] == "0"][0]
    assert (first["ticker"], first["date"], first["close"], first["open"]) == ("AAA", "2020-01-02", " 10.5", "10")
    assert first["source_file"] == "eod_20250103_s000.csv"
    second = [r for r in rows if r["_c0"] == "1"][0]
    assert second["volume"] is None and second["close"] == "NaN"
