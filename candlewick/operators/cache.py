"""How well a cache of prepared dashboards would have served the request log.

The cache drops the dashboard that has been unused for longest.  A request then
finds its dashboard if fewer others than the cache holds were asked for since the
last request for it.  That number is counted once per request and answers for
every size of the cache.

The log is cut into chunks of successive requests.  Others asked for between two
requests for one dashboard, in different chunks, are counted in three parts, each
at its last request before the later chunk or else at its first one in it:
in the chunk of the earlier request, in the chunks between, and in the later chunk.
The first and the last part need one chunk only, the second one a count for each
pair of chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.requests import DASHBOARD
from candlewick.session import new_work_dir

# Requests in a chunk, which one task holds.
CHUNK = 500_000
NEVER = 1 << 40


def earlier_not_larger(values: np.ndarray) -> np.ndarray:
    """For each value, how many before it are not larger."""
    counts = np.zeros(len(values), np.int64)
    order = np.argsort(values, kind="stable")
    # Places are halved again and again; values of a left half come before all of its right half.
    for bit in reversed(range(len(values).bit_length())):
        left = (order >> bit) & 1 == 0
        part = order >> (bit + 1)
        first = np.r_[True, part[1:] != part[:-1]][:len(order)]
        seen = np.cumsum(left)
        before = (seen - left)[first][np.cumsum(first) - 1]
        counts[order[~left]] += (seen - before)[~left]
        order = order[np.argsort(order >> bit, kind="stable")]
    return counts


def _chunk_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """What one chunk adds to the number of others between requests for the same dashboard."""
    rows = rows.sort_values("pos", ignore_index=True)
    chunk, place = rows["chunk"].iloc[0], np.arange(len(rows))
    same = pd.Series(place).groupby([rows["ticker"], rows["year"]])
    last, following = same.shift(1), same.shift(-1)
    local = last.notna().to_numpy()
    # Requests of earlier chunks come before place 0, in their order; -1 stands for none.
    came = rows["last_pos"].fillna(-1).to_numpy(np.int64)
    at = np.where(local, rows["pos"].to_numpy()[last.fillna(0).to_numpy(np.int64)], came)
    within = earlier_not_larger(at)
    within[local] -= last[local].to_numpy(np.int64) + 1
    later = at >= 0
    ends = following.isna().to_numpy()
    goes = np.where(ends, rows["next_chunk"].fillna(NEVER).to_numpy(np.int64), chunk)
    after = earlier_not_larger(-goes[::-1])[::-1]
    left = ends & (goes < NEVER)
    return pd.DataFrame({
        "pos": np.r_[rows["pos"].to_numpy()[later], rows["next_pos"][left].to_numpy(np.int64)],
        "from_chunk": np.r_[np.where(local, chunk, rows["last_chunk"].fillna(-1))[later].astype(np.int64), np.full(left.sum(), chunk)],
        "chunk": np.r_[np.full(later.sum(), chunk), goes[left]],
        "others": np.r_[within[later], after[left]]})


def _between(visits: DataFrame) -> DataFrame:
    """For two chunks, the dashboards last asked for between them before the later one starts."""
    chunks = visits.agg(F.max("chunk")).first()[0] or 0
    last = visits.groupBy("chunk", F.coalesce("next_chunk", F.lit(chunks + 1)).alias("until")).count()
    by_chunk = Window.partitionBy("from_chunk")
    # Between two values of "until", the number does not change.
    steps = last.withColumnRenamed("chunk", "from_chunk").withColumns({
        "alive": F.sum("count").over(by_chunk.orderBy(F.desc("until"))),
        "since": F.coalesce(F.lag("until").over(by_chunk.orderBy("until")), "from_chunk") + 1})
    steps = steps.select("from_chunk", "alive", F.explode(F.sequence("since", "until")).alias("chunk"))
    nearer = Window.partitionBy("chunk").orderBy(F.desc("from_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    return steps.select("from_chunk", "chunk", F.sum("alive").over(nearer).alias("between"))


def cache_hit_curve(parsed: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Hits of caches that hold 1, 2, 4 and so on dashboards, up to one that holds all.

    ``parsed`` has one row per request, as :func:`candlewick.operators.requests.parse_requests`
    returns it.  ``chunk`` is the number of requests that one task compares.
    """
    spark = parsed.sparkSession
    asked = parsed.where(F.col("status") == DASHBOARD).select("received_at", "request_id", "ticker", "year")
    order = ["received_at", "request_id"]
    path = new_work_dir(spark, "request-order")
    (asked.repartitionByRange(max(1, -(-asked.count() // chunk)), *order).sortWithinPartitions(*order)
     .select(F.monotonically_increasing_id().alias("pos"), F.spark_partition_id().cast("long").alias("chunk"), "ticker", "year")
     .write.parquet(path))
    log = spark.read.parquet(path)

    pair = Window.partitionBy("ticker", "year").orderBy("chunk")
    visits = log.groupBy("ticker", "year", "chunk").agg(
        F.min("pos").alias("first"), F.max("pos").alias("last"), F.count("*").alias("requests")).select(
        "ticker", "year", "chunk", "requests", F.lag("last").over(pair).alias("last_pos"), F.lag("chunk").over(pair).alias("last_chunk"),
        F.lead("first").over(pair).alias("next_pos"), F.lead("chunk").over(pair).alias("next_chunk"))
    parts = log.join(visits.drop("requests"), ["ticker", "year", "chunk"]).groupBy("chunk").applyInPandas(
        _chunk_parts, "pos long, from_chunk long, chunk long, others long")
    others = (parts.groupBy("pos", "from_chunk", "chunk").agg(F.sum("others").alias("others"))
              .join(_between(visits), ["from_chunk", "chunk"], "left")
              .select((F.col("others") + F.coalesce("between", F.lit(0))).alias("others")))

    # The number of binary digits gives the first power of two above a number.
    digits = lambda n: F.when(n > 0, F.length(F.bin(n))).otherwise(0)
    found = others.groupBy(digits(F.col("others")).alias("power")).count()
    totals = visits.agg(F.sum("requests").alias("requests"), F.count_if(F.col("last_chunk").isNull()).alias("pairs")).where("pairs > 0")
    sizes = totals.select("requests", F.explode(F.sequence(F.lit(0), digits(F.col("pairs") - 1))).alias("power"))
    hits = F.coalesce(F.sum("count").over(Window.orderBy("power")), F.lit(0))
    return sizes.join(found, "power", "left").select(
        F.expr("shiftleft(1L, power)").alias("capacity"), hits.alias("hits"), "requests",
        (hits / F.col("requests")).alias("hit_rate"))
