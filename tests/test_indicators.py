import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import bars_df, ramp, step, tiny_feed
from candlewick.operators import candles, cleaning, indicators

D = dt.date

# Expected values of the tiny feed, worked out by hand from the formulas.
GOLDEN = {
    ("AAA", D(2019, 12, 30)): dict(sma_10=10, daily_percentage=0, true_range=3, atr=3, rsi=0, vpt_term=0, vpt=0, direction="up"),
    ("AAA", D(2019, 12, 31)): dict(sma_10=11.25, daily_percentage=25, true_range=3, atr=3, rsi=100, vpt_term=50, vpt=50, direction="up"),
    ("AAA", D(2020, 1, 2)): dict(sma_10=10.833333333, daily_percentage=20, true_range=3.5, atr=3.166666667, rsi=50, vpt_term=-60, vpt=-10, direction="down"),
    ("AAA", D(2020, 1, 3)): dict(sma_10=10.625, daily_percentage=0, true_range=1, atr=2.625, rsi=50, vpt_term=0, vpt=-60, direction="flat"),
    ("AAA", D(2020, 1, 6)): dict(sma_10=10.7, daily_percentage=10, true_range=2, atr=2.5, rsi=58.3333, vpt_term=50, vpt=50, direction="up"),
    ("FLAT", D(2020, 1, 2)): dict(sma_10=5, daily_percentage=0, true_range=0, atr=0, rsi=0, vpt_term=0, vpt=0, direction="flat"),
    ("FLAT", D(2020, 1, 3)): dict(sma_10=5, daily_percentage=0, true_range=0, atr=0, rsi=0, vpt_term=0, vpt=0, direction="flat"),
    ("ONE", D(2020, 1, 2)): dict(sma_10=8, daily_percentage=0, true_range=3, atr=3, rsi=0, vpt_term=0, vpt=0, direction="up"),
    ("ZERO", D(2020, 1, 2)): dict(sma_10=2, daily_percentage=0, true_range=0, atr=0, rsi=0, vpt_term=0, vpt=0, direction="flat"),
    ("ZERO", D(2020, 1, 3)): dict(sma_10=1, daily_percentage=100, true_range=2, atr=1, rsi=0, vpt_term=-10, vpt=-10, direction="down"),
    ("ZERO", D(2020, 1, 6)): dict(sma_10=2, daily_percentage=0, true_range=4, atr=2, rsi=66.6667, vpt_term=0, vpt=-10, direction="up"),
    ("GAP", D(2020, 1, 2)): dict(sma_10=4, daily_percentage=0, true_range=2, atr=2, rsi=0, vpt_term=0, vpt=0, direction="flat"),
    ("GAP", D(2020, 1, 3)): dict(sma_10=4.5, daily_percentage=25, true_range=2, atr=2, rsi=100, vpt_term=0, vpt=0, direction="up"),
    ("GAP", D(2020, 1, 6)): dict(sma_10=4.5, daily_percentage=0, true_range=2, atr=2, rsi=100, vpt_term=0, vpt=0, direction=None),
    ("GAP", D(2020, 1, 7)): dict(sma_10=6, daily_percentage=0, true_range=3, atr=2.25, rsi=100, vpt_term=0, vpt=0, direction="up"),
}


@pytest.fixture(scope="module")
def tiny_rows(spark):
    bars = cleaning.clean_bars(tiny_feed(spark))
    df = indicators.with_vpt(indicators.with_rsi(indicators.with_atr(
        indicators.with_daily_percentage(indicators.with_sma_set(bars)))))
    df = df.withColumn("direction", candles.direction())
    return {(r["ticker"], r["date"]): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("key", sorted(GOLDEN, key=str))
def test_golden_values(tiny_rows, key):
    row = tiny_rows[key]
    for name, expected in GOLDEN[key].items():
        if name == "direction":
            assert row[name] == expected, name
        else:
            assert row[name] == pytest.approx(expected, abs=1e-6), name


def test_short_series_has_equal_smas(tiny_rows):
    for row in tiny_rows.values():
        assert row["sma_10"] == row["sma_50"] == row["sma_100"]


def test_indicator_table_matches_single_indicators(spark, tiny_rows):
    table = indicators.indicator_table(cleaning.clean_bars(tiny_feed(spark))).collect()
    assert len(table) == len(GOLDEN)
    for r in table:
        single = tiny_rows[(r["ticker"], r["date"])]
        for c in ("sma_10", "sma_50", "sma_100", "daily_percentage", "atr", "vpt", "rsi"):
            assert r[c] == single[c], c


def test_year_is_cut_after_the_indicators(spark):
    table = indicators.indicator_table(cleaning.clean_bars(tiny_feed(spark)))
    rows = table.where((F.col("ticker") == "AAA") & indicators.in_year("date", 2020)).orderBy("date").collect()
    assert [r["date"] for r in rows] == [D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 6)]
    assert rows[0]["sma_10"] == pytest.approx(10.833333333)


def test_ramp_frame_edges(spark):
    rows = indicators.indicator_table(ramp(spark)).orderBy("date").collect()
    for i, r in enumerate(rows, start=1):
        for n in (10, 50, 100):
            assert r[f"sma_{n}"] == pytest.approx((max(1, i - n) + i) / 2), (i, n)
        assert r["atr"] == pytest.approx(2.0)
        assert r["rsi"] == (0.0 if i == 1 else 100.0)
    assert (rows[-1]["sma_10"], rows[-1]["sma_50"], rows[-1]["sma_100"]) == (115, 95, 70)


def test_step_frame_edges(spark):
    rows = indicators.indicator_table(step(spark)).orderBy("date").collect()
    for i, r in enumerate(rows, start=1):
        if i == 1:
            expected = (0, 0, 0)
        elif i <= 3:
            expected = (10 / i, 100, 100)
        elif i <= 15:
            expected = (10 / i, 100, 0)
        elif i == 16:
            expected = (10 / 15, 100, 0)
        else:
            expected = (0, 0, 0)
        assert (r["atr"], r["rsi"], r["vpt"]) == pytest.approx(expected), i


def test_input_order_and_other_tickers_do_not_matter(spark):
    feed = tiny_feed(spark)
    alone = indicators.indicator_table(cleaning.clean_bars(feed.where(F.col("ticker") == "AAA")))
    shuffled = indicators.indicator_table(cleaning.clean_bars(feed.orderBy(F.rand(7)).repartition(3)))
    a = sorted(alone.collect())
    b = sorted(shuffled.where(F.col("ticker") == "AAA").collect())
    assert a == b


def test_bounds_hold_on_generated_bars(spark):
    rnd = random.Random(3)
    rows = []
    for t in range(5):
        price = 50.0
        for i in range(300):
            price = max(0.01, price * (1 + rnd.uniform(-0.05, 0.05)))
            hi, lo = price * 1.02, price * 0.98
            rows.append((f"T{t}", dt.date(2001, 1, 1) + dt.timedelta(days=i), price, hi, lo,
                         round(price, 2), float(rnd.randint(0, 10_000))))
    table = indicators.indicator_table(bars_df(spark, rows))
    bad = table.where((F.col("rsi") < 0) | (F.col("rsi") > 100) | (F.col("atr") < 0)
                      | (F.col("daily_percentage") < 0)).count()
    assert bad == 0


def test_moving_average_of_any_column(spark):
    df = indicators.with_moving_average(ramp(spark, 30), "volume", 20).collect()
    assert all(r["moving_avg"] == 1000.0 for r in df)


def test_latest_indicators_picks_last_day(spark):
    table = indicators.indicator_table(cleaning.clean_bars(tiny_feed(spark)))
    latest = {r["ticker"]: r["date"] for r in indicators.latest_indicators(table).collect()}
    assert latest == {"AAA": D(2020, 1, 6), "FLAT": D(2020, 1, 3), "ONE": D(2020, 1, 2),
                      "ZERO": D(2020, 1, 6), "GAP": D(2020, 1, 7)}


def test_fill_null_zero_is_scoped(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "a double, b double, c double")
    row = indicators.fill_null_zero(df, ["a", "c"]).collect()[0]
    assert (row["a"], row["b"], row["c"]) == (0.0, None, 0.0)
