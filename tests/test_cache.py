"""The cache's hits against a cache that is filled request by request."""

import datetime as dt
import random
from collections import OrderedDict

import numpy as np
import pytest

from candlewick.operators.cache import cache_hit_curve, earlier_not_larger

SCHEMA = "request_id long, received_at timestamp, status string, ticker string, year int"


def _hits(pairs: list, capacity: int) -> int:
    held, hits = OrderedDict(), 0
    for pair in pairs:
        hits += pair in held
        held[pair] = None
        held.move_to_end(pair)
        if len(held) > capacity:
            held.popitem(last=False)
    return hits


def test_no_requests_give_no_rows(spark):
    assert cache_hit_curve(spark.createDataFrame([], SCHEMA)).count() == 0


def test_earlier_not_larger():
    for size in (0, 1, 2, 7, 64, 65):
        values = np.random.default_rng(size).integers(0, 20, size)
        assert earlier_not_larger(values).tolist() == [int((values[:k] <= v).sum()) for k, v in enumerate(values)]
