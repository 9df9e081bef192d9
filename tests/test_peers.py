"""Tickers that move alike, compared with plain correlations of each pair."""

import datetime as dt

import numpy as np
import pytest

from builders import bars_df
from candlewick.operators import peers


def test_price_peers(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK_TICKERS", 2)
    days = [dt.date(2023, 12, 31) + dt.timedelta(n) for n in range(101)]
    rng = np.random.default_rng(3)
    moves = {t: rng.normal(0, 0.02, 100) for t in "ABCD"}
    moves["TWIN"] = moves["A"].copy()
    moves["FLAT"] = np.zeros(100)
    # It moves only on the days that LATE lacks, so the two can't be compared.
    moves["STILL"] = np.r_[rng.normal(0, 0.02, 30), np.zeros(70)]
    moves["LATE"] = np.r_[np.full(30, np.nan), rng.normal(0, 0.02, 70)]
    moves["SHORT"] = np.r_[rng.normal(0, 0.02, 59), np.full(41, np.nan)]
    closes = {t: 10 * np.cumprod(np.r_[1, 1 + np.nan_to_num(m)]) for t, m in moves.items()}
    rows = [(t, day, 1.0, 1.0, 1.0, float(c), 1.0) for t in moves for day, c, m in
            zip(days, closes[t], np.r_[0 if t != "LATE" else np.nan, moves[t]]) if not np.isnan(m)]
    # LATE's first bar has no return.
    moves["LATE"][30] = np.nan
    found = peers.price_peers(bars_df(spark, rows), 2024, count=3).orderBy("ticker", "rank").collect()

    expected = []
    for one, a in sorted(moves.items()):
        pairs = []
        for other, b in moves.items():
            both = ~np.isnan(a) & ~np.isnan(b)
            if one != other and both.sum() >= 60 and np.ptp(a[both]) > 0 and np.ptp(b[both]) > 0:
                r = np.corrcoef(a[both], b[both])[0, 1]
                pairs.append((-round(r, 9), other, r, int(both.sum())))
        expected += [(one, k + 1, *pair[1:]) for k, pair in enumerate(sorted(pairs)[:3])]
    assert [tuple(r)[:3] + (r.common_days,) for r in found] == [x[:3] + x[4:] for x in expected]
    assert [r.correlation for r in found] == pytest.approx([x[3] for x in expected])
    assert {r.ticker for r in found} == {"A", "B", "C", "D", "TWIN", "STILL", "LATE"}


def test_price_peers_of_no_bars(spark):
    assert peers.price_peers(bars_df(spark, []), 2024).count() == 0
