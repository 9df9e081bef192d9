"""Market summary and missing days, with values worked out by hand."""

import datetime as dt

import pytest

from builders import bars_df
from candlewick.operators.market import market_summary, missing_bars


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def _bars(spark, closes: dict[str, dict[int, float | None]]):
    return bars_df(spark, [(t, day(n), 1.0, 1.0, 1.0, c, 1.0) for t, days in closes.items() for n, c in days.items()])


def test_market_summary(spark):
    rows = market_summary(_bars(spark, {
        "A": {1: 10.0, 2: 11.0, 3: 11.0, 20: 22.0},  # its last step is too long to count
        "B": {1: 10.0, 2: 8.0, 3: 0.0, 4: 5.0},  # nothing can be said from or to a zero close
        "C": {2: 4.0, 3: 5.0, 4: None}})).orderBy("date").collect()
    assert [(r.date.day, r.bars, r.rising, r.falling, r.unchanged) for r in rows] == [
        (1, 2, 0, 0, 0), (2, 3, 1, 1, 0), (3, 3, 1, 0, 1), (4, 2, 0, 0, 0), (20, 1, 0, 0, 0)]
    assert [r.mean_return for r in rows] == [None, pytest.approx(-0.05), pytest.approx(0.125), None, None]
    assert [r.index_level for r in rows] == pytest.approx([100, 95, 106.875, 106.875, 106.875])
    # A's mean is 10.5 on the 2nd and 10.67 on the 3rd, C's is 4.5 on the 3rd.
    assert [r.above_sma_100 for r in rows] == [0, 1, 2, 0, 1]


def test_missing_bars(spark):
    every = dict.fromkeys(range(1, 13), 1.0)
    without = lambda *gone: {n: c for n, c in every.items() if n not in gone}
    found = missing_bars(_bars(spark, {
        "A": without(6), "B": without(6), "C": without(6),  # the 6th is a holiday
        "D": without(5, 7, 10),  # a bar on the holiday doesn't split the gap around it
        "E": without(1, 2, 11, 12),  # not listed yet, and no longer
        "STRAY": {3: 1.0, 9: 1.0}})).orderBy("ticker", "first_missing").collect()
    assert [tuple(r) for r in found] == [("D", day(5), day(7), 2), ("D", day(10), day(10), 1)]
