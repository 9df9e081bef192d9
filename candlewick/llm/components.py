"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it can reach.

    ``edges`` has two long columns; direction, repeats and self-loops do not
    matter.  Returns ``id`` and ``component`` for each node of an edge between
    two different nodes.  Rows with a null are ignored; no edges give no rows.

    Each step hooks every node's neighbours to the smallest one, first the
    larger neighbours, then the smaller ones, until nothing changes.  That takes
    a logarithmic number of steps; each works on an edge table in shared
    storage and none gathers the neighbours of a node in one place.
    """
    left, right = edges.columns[:2]
    edges = (edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull()).where("a <> b").distinct())
    edges = written(edges, "edges")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(small.unionByName(lowest.select("a", F.col("m").alias("b")))
                        .where("a <> b").distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
