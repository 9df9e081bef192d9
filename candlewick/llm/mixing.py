"""Mixing overlapping sources to target sizes.

Documents are summed by the set of sources that they belong to.  A min-cost flow
over those sets then decides how many words each set gives to each source: the
first use of a word is free, each repetition costs more than the one before, so
repeats are spread as evenly as the targets allow.  Last, each set's documents
are chosen in a seeded random order until its share is full.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.expressions import word_count
from candlewick.llm.tables import written

# Documents in a bucket of the seeded order, on average; only one bucket per set is sorted.
BUCKET_DOCS = 1000


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float,
                   most_uses: float) -> dict[str | None, float]:
    """Split ``share`` times all words by weight, none above ``most_uses`` times its size.

    What a cap cuts off goes to the other sources by weight, until none is above.
    """
    targets = dict.fromkeys(sizes, 0.0)
    left, open_sources = share * sum(sizes.values()), set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if left * weights[s] / total > most_uses * sizes[s]}
        for s in above or open_sources:
            targets[s] = float(most_uses * sizes[s]) if above else left * weights[s] / total
        left -= sum(targets[s] for s in above)
        open_sources = open_sources - above if above else set()
    return targets


def route(pools: list[tuple[list[str | None], int]], targets: dict[str | None, float],
          most_uses: int) -> list[dict[str | None, int]]:
    """Words that each pool gives to each of its sources, by min-cost flow.

    ``pools``: the sources and the size of each set of documents.  The cost of a
    word's n-th use is n - 1.  Fills the targets as far as the pools allow.
    """
    sources = list(targets)
    place = {s: 2 + len(pools) + k for k, s in enumerate(sources)}
    arcs: list[list[int]] = []  # head, capacity left, cost; the reverse arc follows each
    out: list[list[int]] = [[] for _ in range(2 + len(pools) + len(sources))]

    def arc(tail: int, head: int, capacity: int, cost: int) -> int:
        out[tail].append(len(arcs))
        out[head].append(len(arcs) + 1)
        arcs.extend(([head, capacity, cost], [tail, 0, -cost]))
        return len(arcs) - 2

    given = []
    for k, (members, size) in enumerate(pools):
        for use in range(most_uses):
            arc(0, 2 + k, size, use)
        given.append({s: arc(2 + k, place[s], most_uses * size, 0) for s in members})
    for s in sources:
        arc(place[s], 1, round(targets[s]), 0)

    while True:
        # Cheapest path with room, by label correcting.
        cost, via, queue = {0: 0}, {}, deque([0])
        while queue:
            node = queue.popleft()
            for a in out[node]:
                head, room, price = arcs[a]
                if room > 0 and cost[node] + price < cost.get(head, float("inf")):
                    cost[head], via[head] = cost[node] + price, a
                    queue.append(head)
        if 1 not in cost:
            return [{s: arcs[a ^ 1][1] for s, a in x.items()} for x in given]
        path, node = [], 1
        while node:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[a][1] for a in path)
        for a in path:
            arcs[a][1] -= amount
            arcs[a ^ 1][1] += amount


def _chosen(docs: DataFrame, cuts: DataFrame, seed: int) -> DataFrame:
    """Documents of each pool, in seeded order, that together come closest to its ``rest``."""
    buckets = max(1, docs.count() // BUCKET_DOCS)
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = (docs.join(F.broadcast(cuts.select("pool", "rest")), "pool").where("rest > 0 and size > 0")
            .withColumns({"order": order, "bucket": F.pmod(order, F.lit(buckets))}))
    sums = docs.groupBy("pool", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.sum("words").over(Window.partitionBy("pool").orderBy("bucket")) - F.col("words"))
    docs = docs.join(sums, ["pool", "bucket"])
    whole = docs.where("before + words <= rest").select("doc_id", "pool", "size", "rest")
    running = F.sum("size").over(Window.partitionBy("pool").orderBy("order", "doc_id"))
    edge = (docs.where("before <= rest and before + words > rest").withColumn("upto", F.col("before") + running)
            .withColumn("gap", F.col("rest") - F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))
                                                     .otherwise(F.col("before"))).over(Window.partitionBy("pool"))))
    edge = edge.withColumn("miss", F.abs(F.col("size") - F.col("gap")))
    # One more document, if that brings the pool closer to its share.
    last = F.row_number().over(Window.partitionBy("pool").orderBy(F.col("upto") <= F.col("rest"), "miss", "doc_id"))
    edge = edge.withColumn("place", last).where("upto <= rest or (place = 1 and miss < gap)")
    return whole.select("doc_id").unionByName(edge.select("doc_id"))


def mix_sources(docs: DataFrame, sources: Column, weigh, share: float = 1.5, most_uses: int = 2,
                seed: int = 0) -> DataFrame:
    """Decide how often each document is used so that sources reach their targets.

    ``docs`` needs ``doc_id`` (a unique integer) and ``text``.  ``sources`` is an
    array column with the sources of each document; a null element is a source
    of its own, a null array means none.  ``weigh`` maps the list of all sources,
    in code point order with null last, to their weights.  The mix has ``share``
    times all words; no source gets more than ``most_uses`` times its size.

    Returns one row per document: ``doc_id``, ``size`` (its words), ``pool``
    (its sources, sorted), ``uses`` (how often it is used), and maps from the
    pool's sources to their ``sizes`` and ``targets``.  A pool misses its share by
    less than one document.  The choice depends on ids, sizes and the seed only,
    so a rerun agrees.  One row per distinct set of sources reaches the driver.
    """
    spark = docs.sparkSession
    members = F.sort_array(F.array_distinct(F.coalesce(sources, F.array())), asc=False)
    sized = written(docs.select("doc_id", word_count(F.col("text")).alias("size"), F.to_json(
        F.struct(members.alias("s")), {"ignoreNullFields": "false"}).alias("pool")), "sizes")
    pools = sized.groupBy("pool").agg(F.sum("size").alias("size")).select(
        "pool", F.from_json("pool", "s array<string>")["s"].alias("sources"), "size").orderBy("pool").collect()

    sizes: dict[str | None, int] = {}
    for row in pools:
        for s in row.sources:
            sizes[s] = sizes.get(s, 0) + row["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets(sizes, dict(zip(names, weigh(names))), share, most_uses)
    flows = route([(row.sources, row["size"]) for row in pools], targets, most_uses)
    cuts = []
    for row, flow in zip(pools, flows):
        words, size = sum(flow.values()), row["size"]
        uses = min(words // size, most_uses) if size else 0
        cuts.append((row.pool, row.sources, uses, words - uses * size,
                     [sizes[s] for s in row.sources], [targets[s] for s in row.sources]))
    cuts = spark.createDataFrame(cuts, "pool string, sources array<string>, uses long, rest long, "
                                       "sizes array<long>, targets array<double>")
    chosen = _chosen(sized, cuts, seed).withColumn("more", F.lit(1))
    return (sized.join(F.broadcast(cuts), "pool").join(chosen, "doc_id", "left")
            .select("doc_id", "size", F.col("sources").alias("pool"),
                    (F.col("uses") + F.coalesce("more", F.lit(0))).alias("uses"), "sizes", "targets"))
