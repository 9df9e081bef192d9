import datetime

from candlewick.operators.screens import rsi_signals


def test_only_tickers_that_moved_are_signalled(spark):
    # Made-up closes: one ticker stands still, one falls every day.
    first = datetime.date(2024, 1, 1)
    rows = [(t, first + datetime.timedelta(d), 50.0 - step * d, 0.0)
            for t, step in (("STILL", 0), ("FALLS", 1)) for d in range(30)]
    found = rsi_signals(spark.createDataFrame(rows, "ticker string, date date, close double, rsi double")).collect()
    assert [(r["ticker"], r["date"], r["signal"]) for r in found] == [("FALLS", datetime.date(2024, 1, 30), "oversold")]
