import datetime as dt

from pyspark.sql import functions as F

from builders import tiny_feed
from candlewick.operators import cleaning, history, indicators
from candlewick.schema import HISTORY_SCHEMA, INDICATORS_SCHEMA


def _table(spark):
    return indicators.indicator_table(cleaning.clean_bars(tiny_feed(spark)))


def test_unpack_inverts_pack_with_nulls_and_shuffled_input(spark):
    table = _table(spark)
    packed = history.pack_history(table.orderBy(F.rand(11)).repartition(3))
    unpacked = history.unpack_history(packed).drop("pos")
    assert sorted(unpacked.select(*INDICATORS_SCHEMA.fieldNames()).collect()) == sorted(table.collect())
    gap = packed.where(F.col("ticker") == "GAP").collect()[0]
    assert gap["close"] == [4.0, 5.0, None, 9.0]
    assert gap["dates"] == sorted(gap["dates"])
    assert all(len(gap[c]) == 4 for c in HISTORY_SCHEMA.fieldNames()[1:])


def test_column_series_keeps_null_elements(spark):
    series = history.column_series(cleaning.clean_bars(tiny_feed(spark)), "close")
    gap = series.where(F.col("ticker") == "GAP").collect()[0]
    assert gap["close"] == [4.0, 5.0, None, 9.0]
    assert len(gap["dates"]) == 4


def test_store_audit_flags(spark):
    d = [dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    lists = {c: [1.0, 2.0] for c in HISTORY_SCHEMA.fieldNames()[2:]}
    good = dict(ticker="GOOD", dates=d, **lists)
    unordered = dict(ticker="BACK", dates=list(reversed(d)), **lists)
    short = dict(ticker="SHORT", dates=d, **{**lists, "rsi": [1.0]})
    missing = dict(ticker="NULL", dates=d, **{**lists, "atr": None})
    empty = dict(ticker="EMPTY", dates=[], **{c: [] for c in lists})
    df = spark.createDataFrame([good, unordered, short, missing, empty], HISTORY_SCHEMA)
    audit = {r["ticker"]: r for r in history.store_audit(df).collect()}
    assert (audit["GOOD"]["ok"], audit["GOOD"]["n_dates"], audit["GOOD"]["null_lists"]) == (True, 2, 0)
    assert (audit["BACK"]["lengths_equal"], audit["BACK"]["dates_ascending"], audit["BACK"]["ok"]) == (True, False, False)
    assert (audit["SHORT"]["lengths_equal"], audit["SHORT"]["ok"]) == (False, False)
    assert (audit["NULL"]["null_lists"], audit["NULL"]["lengths_equal"]) == (1, False)
    assert (audit["EMPTY"]["ok"], audit["EMPTY"]["n_dates"]) == (True, 0)
    unpacked = history.unpack_history(df)
    assert {r["ticker"] for r in unpacked.collect()} == {"GOOD", "BACK"}
    back = unpacked.where(F.col("ticker") == "BACK").orderBy("pos").collect()
    assert [r["date"] for r in back] == list(reversed(d))
