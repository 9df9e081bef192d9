"""Corrected bars and the requests that saw them before; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from builders import LOADED
from candlewick.operators.corrections import asof_join

HOUR = dt.timedelta(hours=1)


def _line(n, ticker, day, close, source, hours):
    return (str(n), ticker, day, "5", "9", "4", close, "100", source, LOADED + hours * HOUR)


def test_asof_join_takes_the_latest_row_also_for_split_keys(spark):
    left = spark.range(5000).select(F.when(F.col("id") % 5 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 3)).alias("k"),
                                    (F.col("id") % 97).alias("t"), "id")
    right = spark.createDataFrame([("hot", 10, "a"), ("hot", 50, "b"), ("k1", 0, "c"), ("k2", 200, "d"), ("k0", None, "e")], "k string, at long, v string")
    found = {r.id: (r.t, r.v) for r in asof_join(left, right, ["k"], "t", "at").collect()}
    want = {}
    for r in left.collect():
        v = {"hot": "b" if r.t >= 50 else "a" if r.t >= 10 else None, "k1": "c"}.get(r.k)
        if v:
            want[r.id] = (r.t, v)
    assert found == want
