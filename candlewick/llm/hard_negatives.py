"""Hard negatives for contrastive training: near vectors of another label.

For an anchor and one of its positives (its nearest vectors of the same label), a
negative is hard when its score lies in a window below the positive's: near enough
to be confused, not so near that its label is in doubt.

Anchors are scored against all rows in blocks.  Rows that can still matter become
keys (anchor, descending score, id).  The shuffle brings an anchor's keys into one
partition and sorts them there, so a single pass meets every positive before its
negatives: it opens a window at each positive and gives out the negatives that fall
into it, holding no more than an anchor's open windows.

A first round of blocks finds the positives, a second one the negatives: knowing the
windows, each block passes on only the best few rows of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import written

# Anchors that are held in memory together, and rows that meet them in one task.
ANCHORS_TOGETHER = 16384
ROWS_TOGETHER = 8192
# Scores that are held at once.
SCORES_AT_ONCE = 1 << 21
SCORED = "anchor long, anchor_id long, score double, id long, place long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` greatest finite scores of each line; of equal ones, the first."""
    if scores.shape[1] > count:
        least = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count]
    else:
        least = np.full(len(scores), -np.inf)
    lines, places = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((places, -scores[lines, places], lines))
    lines, places = lines[order], places[order]
    rank = np.arange(len(lines)) - np.searchsorted(lines, lines)
    return lines[rank < count], places[rank < count]


def _vectors(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as a matrix, the missing ends of short ones filled with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = flat
    return matrix


def _meet(points: DataFrame, anchors: DataFrame, total: int, width: int,
          pick: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Score all anchors against all points in blocks and keep what ``pick`` chooses of each block.

    Blocks form a grid of anchor parts and row parts; a task holds the anchors of
    its cell and lets the rows pass by.  ``pick`` gets the scores (a line per anchor; the
    anchor itself has minus infinity), whether the labels are equal, and the anchors' ``windows``.
    """
    parts = -(-anchors.count() // ANCHORS_TOGETHER) or 1
    shares = -(-total // ROWS_TOGETHER) or 1
    spread = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["part", "share", "passes", "place", "id", "label", "vector", "windows"]
    held = anchors.withColumns({"part": spread("place", parts), "passes": F.lit(False)}).withColumn("share", each(shares))
    rows = points.withColumns({"share": spread("place", shares), "passes": F.lit(True),
                               "windows": F.lit(None).cast("array<double>")}).withColumn("part", each(parts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, anchor = None, None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                part = batch.slice(first, last - first)
                place, ids, labels = (part.column(k).to_numpy() for k in (3, 4, 5))
                vectors = _vectors(part.column(6), width)
                if not keys[first, 2]:
                    new = (place, ids, labels, vectors, np.array(part.column(7).to_pylist(), float).reshape(len(ids), -1))
                    same = cell == tuple(keys[first, :2])
                    anchor = tuple(map(np.concatenate, zip(anchor, new))) if same else new
                    cell = tuple(keys[first, :2])
                    continue
                if cell != tuple(keys[first, :2]):
                    continue
                by_id = np.lexsort((place, ids))
                place, ids, labels, vectors = place[by_id], ids[by_id], labels[by_id], vectors[by_id]
                step = max(1, SCORES_AT_ONCE // len(ids))
                for low in range(0, len(anchor[0]), step):
                    a = [x[low:low + step] for x in anchor]
                    scores = a[3] @ vectors.T
                    scores[a[0][:, None] == place] = -np.inf
                    line, at = pick(scores, a[2][:, None] == labels, a[4])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (a[0][line], a[1][line], scores[line, at], ids[at], place[at])],
                        ["anchor", "anchor_id", "score", "id", "place"])

    return (held.select(*columns).unionByName(rows.select(*columns)).repartition("part", "share")
            .sortWithinPartitions("part", "share", "passes").mapInArrow(score, SCORED))


def _open_windows(count: int, low: int, high: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over sorted keys that opens a window at each positive and fills it with negatives."""
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for key, anchor_id, score, negative, other in zip(*(x.to_pylist() for x in batch.columns[:5])):
                if key != anchor:
                    anchor, windows = key, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, best, given = window
                    if given < count and low * best <= 100 * score <= high * best:
                        window[2] += 1
                        found.append((anchor_id, positive, given + 1, other, best, score))
            columns = list(zip(*found)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [
                "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return mine


def usable(vector: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def mine_hard_negatives(points: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5,
                        negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest vectors of the same label.

    ``points`` has ``vec_id`` and ``label`` (integers) and ``embedding``; anchors are the rows
    for whose ``vec_id`` ``is_anchor`` holds.  A score is the inner product in double
    precision.  An anchor's positives are its ``positives`` best other rows of the same
    label; a positive's negatives are the ``negatives`` best rows of another label whose
    score lies between ``low`` and ``high`` percent of the positive's.  Of equal scores the
    smaller ``vec_id`` comes first.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both
    scores.  Rows with a null id or label, or without a usable vector, take no part; short vectors
    count as filled with zeros; of repeated rows each is a row of its own.  Anchors
    without positives, and positives without negatives, have no rows.
    """
    valid = points.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    valid = valid.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull())
    # The places are written once, so that a repeated task cannot number rows anew.
    rows = written(valid.withColumn("place", F.monotonically_increasing_id()), "vectors")
    total, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    anchors = rows.where(is_anchor(F.col("id")))

    nearest = _meet(rows, anchors.withColumn("windows", F.array().cast("array<double>")), total, width,
                    lambda scores, same, windows: _best(np.where(same, scores, -np.inf), positives))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "place")
    positive = written(nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives), "positives")

    def in_windows(scores: np.ndarray, same: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.zeros(scores.shape, bool)
        for best in windows.T[:, :, None]:
            inside = ~same & (low * best <= 100 * scores) & (100 * scores <= high * best)
            chosen[_best(np.where(inside, scores, -np.inf), negatives)] = True
        return np.nonzero(chosen)

    scores = [F.max(F.when(F.col("rank") == k + 1, F.col("score"))) for k in range(positives)]
    windows = positive.groupBy(F.col("anchor").alias("place")).agg(F.array(*scores).alias("windows"))
    negative = _meet(rows, anchors.join(windows, "place"), total, width, in_windows)
    keys = [c.withColumn("negative", F.lit(flag)).select("anchor", "anchor_id", "score", "negative", "id", "place")
            for c, flag in ((positive, False), (negative, True))]
    return (keys[0].unionByName(keys[1]).repartition("anchor")
            .sortWithinPartitions("anchor", F.desc("score"), "negative", "id", "place")
            .mapInArrow(_open_windows(negatives, low, high), MINED))
