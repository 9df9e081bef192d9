import math
import random

import pytest

from candlewick.llm import hard_negatives
from candlewick.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string"


def plain_negatives(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    found = []
    for a, anchor in enumerate(rows):
        if not is_anchor(anchor[0]):
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor[1], r[1])), r[0], k, r[2]) for k, r in enumerate(rows) if k != a)
        for best, positive, *_ in [x for x in scored if x[3] == anchor[2]][:positives]:
            inside = [x for x in scored if x[3] != anchor[2] and low * -best <= 100 * -x[0] <= high * -best]
            found += [(anchor[0], positive, k + 1, x[1], float(-best), float(-x[0])) for k, x in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 40])
def test_equals_plain_version(spark, monkeypatch, block):
    """Also with small blocks, so that anchors and rows meet in many tasks."""
    monkeypatch.setattr(hard_negatives, "ROWS_TOGETHER", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_TOGETHER", block)
    draw = random.Random(2)
    rows = [(k, [float(draw.randrange(-3, 6)) for _ in range(4)], draw.randrange(3), "x") for k in range(400)]
    # Ties, unusable vectors, missing labels and the zero vector.
    rows += [(400 + k, rows[k][1], rows[k][2], None) for k in range(50)]
    rows += [(500, None, 1, "x"), (501, [1.0, None, 1.0, 1.0], 1, "x"), (502, [float("nan")] * 4, 1, "x"), (510, [1.0] * 4, None, "x"),
             (520, [0.0] * 4, 1, "x"), (503, [float("inf")] * 4, 2, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_empty_tables_lonely_anchors_and_repeated_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    everyone = lambda vec_id: vec_id >= 0
    assert mine_hard_negatives(frame([]), everyone).count() == 0
    assert mine_hard_negatives(frame([(1, [1.0], 1, None)]), everyone).count() == 0
    # A repeated row is another row: each copy is the other's positive.
    rows = [(1, [2.0, 0.0], 1, None)] * 2 + [(2, [1.0, 0.0], 2, None)]
    assert sorted(map(tuple, mine_hard_negatives(frame(rows), lambda i: i == 1).collect())) == [(1, 1, 1, 2, 4.0, 2.0)] * 2
