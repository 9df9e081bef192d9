"""Approximate nearest neighbours by inner product, with a neighbour graph.

NN-descent builds the graph: a point's neighbours are likely to be neighbours of
each other, so each round joins every point's neighbours in both directions,
compares them in pairs and keeps the best, until few lists change.  The first lists
come from blocks of points around sampled pivots; where a fixed number of pivots leaves
blocks too large, these are split again by pivots of their own.
A query then walks the graph greedily, always on from the best points found so far,
until all of these have been visited.  It starts from its own place and from the best of
a fixed sample of points, which every query is compared with: so it also gets out of a
part of the graph that has no link to the rest, and a table as small as the sample is
compared whole.

Equal vectors are one point.  The graph is built and walked with one byte per
coordinate and a scale for each vector, so that long vectors leave short ones exact;
the points found are scored again on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.expressions import bind
from candlewick.llm.shingles import mixed
from candlewick.llm.tables import written

# Neighbours kept for each point.
DEGREE = 40
# Points that list a point among their neighbours and are joined with it, at most.
REVERSE = 24
# Sampled pivots at least and at most, the blocks that each point joins, and the points compared in one block.
PIVOTS = 256
MOST_PIVOTS = 4096
BLOCKS = 6
BLOCK_POINTS = 1000
# Points of a large block that one group holds while the block is split.
SPLIT_POINTS = 50_000
# The graph is done when a round changes less than this share of the lists.
CHANGED = 0.05
# Best points of a query that are all visited, at least; the better half is scored exactly.
BEAM = 128
# Sampled points that every query is compared with, at least, and how many of them it starts from.
SAMPLE = 1000
STARTS = 4
LIST = "array<struct<s:float,v:bigint>>"


def _points(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct usable vectors with their byte codes; all usable ids with their point."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    rows = rows.where("vec_id is not null and embedding is not null").where(usable)
    # Adding 0 makes -0.0 equal to 0.0.
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))
    rows = rows.where(F.exists("embedding", lambda x: x != 0))
    points = written(rows.groupBy("embedding").agg(F.min("vec_id").alias("id")), "vectors")
    members = rows.join(points, "embedding").select("vec_id", "id")
    largest = points.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0] or 1.0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_code(np.array(x), largest) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["id", "code"])

    codes = written(points.select("id", "embedding").mapInArrow(encode, "id long, code binary"), "codes")
    return points.join(codes, "id"), members


def _code(vector: np.ndarray, largest: float) -> bytes:
    """The vector's own scale, as a share of the largest coordinate of all, and its coordinates in bytes."""
    own = np.abs(vector).max()
    return np.float32(own / largest).tobytes() + np.rint(vector / own * 127).astype(np.int8).tobytes()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, from sorted batches."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        keys = rows.column(0).to_numpy()
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(1, np.int64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield rows.slice(a, b - a)
        rest = rows.slice(int(cuts[-1]))
    if rest is not None and rest.num_rows:
        yield rest


def _matrix(codes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes as rows of floats, which hold their inner products exactly, and the scale of each row."""
    table = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    return table[:, 4:].astype(np.float32), table[:, :4].copy().view(np.float32).ravel()


def _products(codes: list[bytes]) -> np.ndarray:
    """Inner products of all pairs; a pair has the same one wherever it is computed."""
    rows, scales = _matrix(codes)
    scores = (rows @ rows.T) * np.outer(scales, scales)
    np.fill_diagonal(scores, -np.inf)
    return scores


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, lists = [x[0] for x in rows], rows
    ends = np.cumsum([0] + [len(x[1]) for x in lists], dtype=np.int32)
    scores = np.concatenate([x[1] for x in lists]).astype(np.float32) if rows else np.zeros(0, np.float32)
    found = np.concatenate([x[2] for x in lists]).astype(np.int64) if rows else np.zeros(0, np.int64)
    items = pa.StructArray.from_arrays([pa.array(scores), pa.array(found)], ["s", "v"])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), items)],
                                      ["id", "near"])


def _best(lists: DataFrame, count: int) -> DataFrame:
    """Merge the lists of each id and keep its best entries."""
    merged = lists.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("near")), asc=False).alias("near"))
    # Equal entries are neighbours in the sorted list.
    once = bind(F.col("near"), lambda x: F.filter(x, lambda e, k: (k == 0) | (e != F.get(x, k - 1))))
    return merged.select("id", F.slice(once, 1, count).alias("near"))


def _directions(codes: list[bytes]) -> np.ndarray:
    """Pivots as vectors of length 1, or a long one would draw all points."""
    rows = _matrix(codes)[0]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _around_pivots(points: DataFrame) -> DataFrame:
    """Each point's blocks: those of its nearest pivots."""
    count = points.count()
    # A block holds no more points on average than are compared at once, and enough to fill its lists.
    needed = -(-count * BLOCKS // BLOCK_POINTS)
    wanted = min(max(needed, min(PIVOTS, count * BLOCKS // (5 * DEGREE)), 1), MOST_PIVOTS)
    codes = points.orderBy(F.xxhash64("id"), "id").limit(wanted).select("code").toArrow().column("code").to_pylist()
    pivots = _directions(codes) if codes else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = _matrix(batch.column(1).to_pylist())[0] @ pivots.T
                own = min(BLOCKS, len(pivots))
                nearest = np.argpartition(-scores, own - 1, axis=1)[:, :own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nearest.ravel().astype(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), own)))],
                    ["block", "id"])

    blocks = written(points.select("id", "code").mapInArrow(assign, "block long, id long"), "blocks")
    reach = MOST_PIVOTS
    while reach < needed:
        blocks = written(_split_blocks(blocks, points), "blocks")
        reach *= MOST_PIVOTS
    return blocks


def _split_blocks(blocks: DataFrame, points: DataFrame) -> DataFrame:
    """Split blocks with too many points by pivots drawn from each of them."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            leads = group.column("leads").to_numpy()
            codes = group.column("code")
            ids = group.column("id").to_numpy()
            block = group.column("block").to_numpy()[~leads]
            if leads.any() and len(block):
                pivots = _directions(codes.filter(pa.array(leads)).to_pylist())
                rows = _matrix(codes.filter(pa.array(~leads)).to_pylist())[0]
                nearest = np.concatenate([np.argmax(x @ pivots.T, axis=1) for x in np.array_split(rows, len(rows) // 4096 + 1)])
                block = mixed(block.astype(np.uint64) ^ mixed(ids[leads][nearest].astype(np.uint64))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(ids[~leads])], ["block", "id"])

    sizes = blocks.groupBy("block").agg(F.count("*").alias("size"))
    sized = blocks.join(sizes, "block")
    large = sized.where(F.col("size") > BLOCK_POINTS).join(points.select("id", "code"), "id")
    parts = F.ceil(F.col("size") / SPLIT_POINTS)
    wanted = F.least(F.ceil(F.col("size") / BLOCK_POINTS) + 1, F.lit(MOST_PIVOTS))
    members = large.select("block", F.pmod(F.xxhash64("id"), parts).alias("part"), F.lit(False).alias("leads"), "id", "code")
    # Every part of a block gets all of the block's pivots.
    pivots = large.where(F.pmod(F.xxhash64("id", "block"), "size") < wanted).select(
        "block", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("leads"), "id", "code")
    rows = members.unionByName(pivots).select(F.xxhash64("block", "part").alias("group"), "block", "leads", "id", "code")
    split = rows.repartition("group").sortWithinPartitions("group", F.desc("leads"), "id").mapInArrow(assign, "block long, id long")
    return split.unionByName(sized.where(F.col("size") <= BLOCK_POINTS).select("block", "id"))


def _first_lists(points: DataFrame) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches):
            ids = block.column("id").to_numpy()
            # Groups may exceed the planned size a little, never much: parts are drawn by hash.
            scores = _products(block.column("code").to_pylist())
            count = min(DEGREE, len(ids) - 1)
            if count > 0:
                top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
                yield _batch([(i, scores[k, t], ids[t]) for k, (i, t) in enumerate(zip(ids.tolist(), top))])

    blocks = _around_pivots(points)
    parts = blocks.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_POINTS).alias("parts"))
    blocks = blocks.join(parts, "block").select(
        F.xxhash64("block", F.pmod(F.xxhash64("id", "block"), "parts")).alias("block"), "id")
    rows = blocks.join(points.select("id", "code"), "id").select("block", "id", "code")
    lists = rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, f"id long, near {LIST}")
    return written(_best(lists, DEGREE), "graph")


def _improve(graph: DataFrame, points: DataFrame) -> DataFrame:
    """One round: compare the neighbours of every point with each other."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        column = np.full(1 << 16, -1)
        for group in _groups(batches):
            ids = group.column("id").to_numpy()
            known = [np.frombuffer(x, np.uint16) for x in group.column("known").to_pylist()]
            owner = np.repeat(np.arange(len(ids)), [len(x) for x in known])
            marks = (mixed(ids.astype(np.uint64)) >> np.uint64(48)).astype(np.int64)
            column[marks] = np.arange(len(ids))
            place = column[np.concatenate(known)]
            column[marks] = -1
            scores = _products(group.column("code").to_pylist())
            scores[owner[place >= 0], place[place >= 0]] = -np.inf
            better = scores > group.column("least").to_numpy()[:, None]
            for k in np.flatnonzero(better.any(axis=1)).tolist():
                found.append((int(ids[k]), scores[k, better[k]], ids[better[k]]))
            if len(found) > 20_000:
                yield _batch(found)
                found = []
        yield _batch(found)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Two-byte marks of a point's neighbours, to skip them, and the score that a new one must beat."""
        for batch in batches:
            near = batch.column(1)
            ends = near.offsets.to_numpy()
            items = near.values
            marks = (mixed(items.field("v").to_numpy().astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
            scores = items.field("s").to_numpy()
            known = [marks[a:b].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]
            least = np.where(np.diff(ends) < DEGREE, -np.inf, scores[ends[1:] - 1] if len(scores) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known, pa.binary()), pa.array(least.astype(np.float32))], ["id", "known", "least"])

    pairs = graph.select("id", F.explode("near").alias("x")).select("id", "x.v", "x.s")
    rank = F.row_number().over(Window.partitionBy("v").orderBy(F.desc("s"), "id"))
    back = pairs.withColumn("r", rank).where(F.col("r") <= REVERSE).select(F.col("v").alias("center"), "id")
    members = pairs.select(F.col("id").alias("center"), F.col("v").alias("id")).unionByName(back).distinct()
    state = graph.mapInArrow(summary, "id long, known binary, least float")
    rows = members.join(points.select("id", "code").join(state, "id"), "id").select("center", "id", "code", "known", "least")
    new = rows.repartition("center").sortWithinPartitions("center").mapInArrow(join, f"id long, near {LIST}")
    return written(_best(graph.unionByName(new), DEGREE), "graph")


def _changed(old: DataFrame, new: DataFrame) -> float:
    """The share of lists that differ between two graphs."""
    before, after = (x.select("id", F.xxhash64("near.v").alias(name)) for x, name in ((old, "a"), (new, "b")))
    differs = (~F.col("a").eqNullSafe(F.col("b"))).cast("int")
    return after.join(before, "id", "left").agg(F.avg(differs)).first()[0] or 0.0


def _walk(queries: DataFrame, graph: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """At least ``2 * count`` points near each query, or all, found by greedy steps through the graph."""
    beam = max(BEAM, 4 * count)
    sample = points.orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE, beam)).select("id", "code").toArrow()
    sampled, codes = sample.column("id").to_numpy(), sample.column("code").to_pylist()

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best points of the sample for each query."""
        for batch in batches:
            rows = []
            around, scales = _matrix(codes) if len(batch) else (None, None)
            for query, own in zip(*(x.to_pylist() for x in batch.columns)):
                vector, scale = _matrix([own])
                scores = (around @ vector[0]) * (scales * scale)
                best = np.argsort(-scores, kind="stable")[:beam]
                rows.append((query, scores[best], sampled[best]))
            yield _batch(rows)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids = batch.column(2)
            ends, ids = ids.offsets.to_numpy().tolist(), ids.values.to_numpy()
            for k, (query, own, codes) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 3)))):
                around, scales = _matrix([codes[i:i + len(own)] for i in range(0, len(codes), len(own))])
                vector, scale = _matrix([own])
                rows.append((query, (around @ vector[0]) * (scales * scale), ids[ends[k]:ends[k + 1]]))
            yield _batch(rows)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A point's neighbours with their codes, end to end."""
        for group in _groups(batches):
            ids = pa.ListArray.from_arrays(pa.array([0, group.num_rows], pa.int32()), group.column("v").combine_chunks())
            yield pa.RecordBatch.from_arrays(
                [group.column("id").slice(0, 1).combine_chunks(), ids,
                 pa.array([b"".join(group.column("code").to_pylist())], pa.binary())], ["id", "ids", "codes"])

    pairs = graph.select("id", F.explode("near.v").alias("v")).join(
        points.select(F.col("id").alias("v"), "code"), "v").select("id", "v", "code")
    around = written(pairs.repartition("id").sortWithinPartitions("id").mapInArrow(
        gather, "id long, ids array<long>, codes binary"), "adjacency")
    vectors = written(queries.select(F.col("id").alias("query"), F.col("code").alias("own")), "queries")
    found = written(vectors.mapInArrow(begin, f"id long, near {LIST}"), "found")
    starts = found.select(F.col("id").alias("query"), F.explode(F.slice("near", 1, STARTS)).alias("x")).select("query", "x.v")
    front = written(vectors.select("query", F.col("query").alias("id")).union(starts).distinct(), "front")
    done = front
    while not front.isEmpty():
        rows = front.join(around, "id").join(vectors, "query").select("query", "own", "ids", "codes")
        new = rows.mapInArrow(step, f"id long, near {LIST}")
        found = written(_best(found.unionByName(new), beam), "found")
        best = found.select(F.col("id").alias("query"), F.explode("near").alias("x"))
        fresh = best.select("query", F.col("x.v").alias("id")).join(done, ["query", "id"], "left_anti")
        front = written(fresh, "front")
        done = done.unionByName(front)
    return found.select(F.col("id").alias("query"), F.explode(F.slice("near", 1, beam // 2)).alias("x")).select("query", "x.v")


def nearest_vectors(vectors: DataFrame, is_query, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, approximately.

    ``vectors`` has ``vec_id`` (a unique integer) and ``embedding`` (an array of
    numbers, all of one length); other columns are ignored.  ``is_query`` maps
    the ``vec_id`` column to a condition; every other row is a candidate.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller ``vec_id``.  Vectors that are null,
    zero or hold a null or a non-finite number take no part.  Fewer candidates
    than ``count`` are all returned.
    """
    points, members = _points(vectors)
    points, members = written(points, "points"), written(members, "members")
    graph = _first_lists(points)
    changed = 1.0
    while changed >= CHANGED:
        last, graph = graph, _improve(graph, points)
        changed = _changed(last, graph)

    asked = members.where(is_query(F.col("vec_id")))
    queries = points.join(asked.select("id").distinct(), "id", "left_semi")
    near = _walk(queries, graph, points, count)
    near = near.unionByName(queries.select(F.col("id").alias("query"), F.col("id").alias("v"))).distinct()
    vector = points.select("id", "embedding")
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = (near.join(vector.select(F.col("id").alias("query"), F.col("embedding").alias("a")), "query")
              .join(vector.select(F.col("id").alias("v"), F.col("embedding").alias("b")), "v")
              .select("query", "v", product.alias("score")))
    # Of equal vectors, the smallest ids come first; one more in case the query is among them.
    first = F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))
    copies = members.withColumn("r", first).where(F.col("r") <= count + 1).select(F.col("id").alias("v"), "vec_id")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    short = written(scored.join(copies, "v").withColumn("r", best).where(F.col("r") <= count + 1)
                    .select("query", "vec_id", "score"), "short-lists")
    answers = (asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(short, "query")
               .where("query_id <> vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
