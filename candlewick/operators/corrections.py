"""Which answered requests showed bars that the vendor has corrected since.

A bar that was delivered in several versions showed another value than today for some
spans of time.  Those spans are cut into a timeline for each ticker and year: from when to
when how many of its days were later corrected.  A request then needs one look at its
timeline, an as-of join: the latest entry at or before the time it was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.cleaning import typed_lines
from candlewick.operators.requests import DASHBOARD
from candlewick.operators.skew import SALT, SALTS, hot_keys
from candlewick.schema import PRICE_COLUMNS


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` of equal ``keys`` at or before its time.

    Rows of both sides are sorted together by key and time, so each is read once, however many rows
    a key has.  A key with many rows in ``left`` is split over several tasks, each with a
    copy of its rows in ``right``.  Rows of ``left`` without a match, or with a null key or time, are
    left out; of equal times in ``right`` any one row is taken.  The other columns' names must differ.
    """
    ours, theirs = [[c for c in side.columns if c not in keys] for side in (left, right)]
    hot = F.broadcast(hot_keys(left, keys))
    salts = F.coalesce(F.col(SALTS), F.lit(1))
    at = F.col("_at").isNotNull()
    left = (left.join(hot, keys, "left").withColumn("_at", F.col(left_time)).where(at)
            .select(*keys, "_at", F.pmod(F.xxhash64(*ours), salts).cast("int").alias(SALT),
                    F.struct(*ours).alias("_left"), F.lit(None).cast(right.select(F.struct(*theirs)).schema[0].dataType).alias("_right")))
    right = (right.join(hot, keys, "left").withColumn("_at", F.col(right_time)).where(at)
             .select(*keys, "_at", F.explode(F.sequence(F.lit(0), salts - 1)).alias(SALT),
                     F.lit(None).cast(left.schema["_left"].dataType).alias("_left"), F.struct(*theirs).alias("_right")))
    # At equal times the row that is looked for comes first.
    order = Window.partitionBy(*keys, SALT).orderBy("_at", F.col("_left").isNotNull())
    latest = F.last("_right", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = left.unionByName(right).withColumn("_right", latest)
    return found.where(F.col("_left").isNotNull() & F.col("_right").isNotNull()).select(*keys, "_left.*", "_right.*")


def outdated_spans(feed: DataFrame) -> DataFrame:
    """When a ticker's day showed other values than now: ``since`` (included) and ``until``.

    ``corrected_at`` is when the version that counts now was loaded.
    """
    versions = (typed_lines(feed).where("valid").groupBy("ticker", "date", "ingested_at")
                .agg(F.max(F.struct("source_file", "line", *PRICE_COLUMNS)).alias("bar")))
    by_load = Window.partitionBy("ticker", "date").orderBy("ingested_at")
    final = F.last(F.struct("ingested_at", "bar")).over(by_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    spans = versions.withColumn("until", F.lead("ingested_at").over(by_load)).withColumn("final", final).where("until is not null")
    equal = F.lit(True)
    for c in PRICE_COLUMNS:
        equal = equal & F.col(f"bar.{c}").eqNullSafe(F.col(f"final.bar.{c}"))
    return spans.where(~equal).select("ticker", F.year("date").alias("year"), F.col("ingested_at").alias("since"), "until",
                                      F.col("final.ingested_at").alias("corrected_at"))


def correction_timeline(spans: DataFrame) -> DataFrame:
    """From each moment ``at`` on: days of the ticker and year that were corrected later, and when last.

    A year has at most a few hundred days with several versions, so the spans that meet in a
    ticker and year stay few.
    """
    key = ["ticker", "year"]
    moments = spans.select(*key, F.explode(F.array("since", "until")).alias("at")).distinct()
    open_then = (F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))
    return (moments.join(spans, key).groupBy(*key, "at")
            .agg(F.count_if(open_then).cast("int").alias("corrected_days"),
                 F.max(F.when(open_then, F.col("corrected_at"))).alias("corrected_at")))


def outdated_dashboards(parsed: DataFrame, feed: DataFrame) -> DataFrame:
    """Dashboard requests that showed at least one bar which was corrected after they were received."""
    requests = parsed.where(F.col("status") == DASHBOARD).select("request_id", "received_at", "ticker", "year")
    found = asof_join(requests, correction_timeline(outdated_spans(feed)), ["ticker", "year"], "received_at", "at")
    return found.where("corrected_days > 0").select("request_id", "received_at", "ticker", "year", "corrected_days", "corrected_at")
