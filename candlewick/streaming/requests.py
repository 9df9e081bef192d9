"""Streaming answers to dashboard requests and streaming request counts.

The request log is read as a stream.  A retried request appears twice with
the same id; Spark's streaming de-duplication keeps one row per id in its
state, checkpointed with the query, so each request is answered and
counted once, also after restarts and compactions.  The state lies on disk (RocksDB) and so
may outgrow memory.  No watermark is used: a row received
hours or days late is answered and counted in its own hour like any other.

An answer names the dashboard it was given.  Each batch writes a dashboard once,
however often it was requested; reading the answers joins the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick.operators.dashboard import answer_rows, ticker_years
from candlewick.operators.requests import DASHBOARD, classify_requests, parse_requests, utc_hour
from candlewick.operators.skew import key_counts, salted_join
from candlewick.schema import DASHBOARD_METRICS, DASHBOARD_SCHEMA, REQUEST_LOG_SCHEMA
from candlewick.sources.tables import written
from candlewick.streaming.segments import BATCH, BatchTables, View, fingerprint, latest_per_key

ANSWERS_SCHEMA = (T.StructType().add("request_id", "long").add("received_at", "timestamp").add("ticker", "string")
                  .add("year", "integer").add("board", "long"))
BOARDS_SCHEMA = (T.StructType().add("ticker", "string").add("year", "integer").add("board", "long")
                 .add(DASHBOARD_SCHEMA["days"]))
RATE_SCHEMA = T.StructType().add("hour", "timestamp").add("status", "string").add("requests", "long")
# The number of rows in the state is not counted: that would cost one more lookup for each new request.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamTables:
    """Output tables and checkpoint of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def open(self, spark: SparkSession) -> BatchTables:
        # These tables are always read whole: more buckets would only cut each task's rows into tiny files.
        return BatchTables(spark, f"{self.root}/output", buckets=1)


def _request_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).dropDuplicates(["request_id"])


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query whose state lies on disk; the session's own settings stay as they were."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_request_answers(spark: SparkSession, source_dir: str, history: DataFrame,
                          tables: StreamTables, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Answer requests landing in ``source_dir`` from ``history``; write answers exactly once."""
    def answer(batch: DataFrame, batch_id: int) -> None:
        attempt = tables.open(batch.sparkSession).begin(batch_id)
        if attempt is None:
            return
        asked = parse_requests(batch).where(F.col("status") == DASHBOARD).persist()
        boards = ticker_years(history, asked.select("ticker", "year").distinct())
        boards = attempt.write("boards", boards.select("ticker", "year", F.xxhash64("days").alias("board"), "days"), "ticker")
        given = asked.join(boards.select("ticker", "year", "board"), ["ticker", "year"])
        attempt.write("answers", given.select(*ANSWERS_SCHEMA.fieldNames()), "request_id")
        attempt.commit()
        asked.unpersist()

    writer = (_request_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(answer).option("checkpointLocation", tables.checkpoint))
    return _start(spark, writer, available_now)


def written_answers(spark: SparkSession, tables: StreamTables, view: View | None = None) -> DataFrame:
    """All answers given so far: the chart series of every answered request."""
    stored = tables.open(spark)
    view = view or stored.view()
    boards = stored.read("boards", BOARDS_SCHEMA, view).select(*BOARDS_SCHEMA.fieldNames())
    answers = stored.read("answers", ANSWERS_SCHEMA, view).select("request_id", "ticker", "year", "board")
    key = ["ticker", "year", "board"]
    joined = salted_join(answers, boards.dropDuplicates(key), key, salt_by=["request_id"],
                         counts=written(key_counts(answers, key), "answered-boards"), grows=True, gather="request_id")
    return answer_rows(joined)


def start_request_rates(spark: SparkSession, source_dir: str, tables: StreamTables,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep hourly request counts by status; each batch writes the hours it changed."""
    requests = _request_stream(spark, source_dir, max_files_per_trigger)
    parsed = classify_requests(requests)
    counts = (parsed.groupBy(utc_hour("received_at").alias("hour"), "status")
              .agg(F.count(F.lit(1)).alias("requests")))

    def record(batch: DataFrame, batch_id: int) -> None:
        attempt = tables.open(batch.sparkSession).begin(batch_id)
        if attempt is not None:
            attempt.write("rates", batch, "hour")
            attempt.commit()

    writer = (counts.writeStream.outputMode("update").foreachBatch(record)
              .option("checkpointLocation", tables.checkpoint))
    return _start(spark, writer, available_now)


def current_rates(spark: SparkSession, tables: StreamTables, view: View | None = None) -> DataFrame:
    """The latest count of every hour and status."""
    return latest_per_key(tables.open(spark).read("rates", RATE_SCHEMA, view), ["hour", "status"]).select(*RATE_SCHEMA.fieldNames())


def _given_boards(answers: DataFrame) -> DataFrame:
    return answers.groupBy("ticker", "year", "board").agg(F.count(F.lit(1)).alias("answers"))


def compact_answers(spark: SparkSession, tables: StreamTables) -> bool:
    """Fold the answers of all batches, and keep every dashboard once; False if there was nothing to fold.

    Before readers see the result, it must hold the same answers, and a dashboard for each.  A
    compaction that stops part-way changes nothing.  Which requests were answered is
    kept in the stream's own state, so a repeated request stays unanswered.
    """
    stored = tables.open(spark)
    view = stored.view()
    fold = stored.begin_fold(view)
    if fold is None:
        return False
    before = stored.read("answers", ANSWERS_SCHEMA, view)
    boards = fold.write("boards", stored.read("boards", BOARDS_SCHEMA, view)
                        .dropDuplicates(["ticker", "year", "board"]).select(*BOARDS_SCHEMA.fieldNames(), BATCH), "ticker")
    answers = fold.write("answers", before.select(*ANSWERS_SCHEMA.fieldNames(), BATCH), "request_id")
    columns = ANSWERS_SCHEMA.fieldNames()
    lost = _given_boards(answers).join(boards, ["ticker", "year", "board"], "left_anti")
    if fingerprint(before.select(*columns)) != fingerprint(answers.select(*columns)) or not lost.isEmpty():
        raise RuntimeError(f"the folded answers differ from the written ones in {stored.root}")
    fold.commit()
    return True


def compact_rates(spark: SparkSession, tables: StreamTables) -> bool:
    """Fold the hourly counts of all batches into the latest of each hour; False if there was nothing to fold."""
    stored = tables.open(spark)
    view = stored.view()
    fold = stored.begin_fold(view)
    if fold is None:
        return False
    latest = latest_per_key(stored.read("rates", RATE_SCHEMA, view), ["hour", "status"])
    rates = fold.write("rates", latest.select(*RATE_SCHEMA.fieldNames(), BATCH), "hour")
    if fingerprint(current_rates(spark, tables, view)) != fingerprint(rates.select(*RATE_SCHEMA.fieldNames())):
        raise RuntimeError(f"the folded counts differ from the written ones in {stored.root}")
    fold.commit()
    return True


def hourly_service(spark: SparkSession, answers: StreamTables, rates: StreamTables) -> DataFrame:
    """Requests, answered requests and answer rows of every hour and status.

    An answer's rows are counted from its dashboard's days; no answer is spelled out.
    """
    stored = answers.open(spark)
    view = stored.view()
    boards = (stored.read("boards", BOARDS_SCHEMA, view).dropDuplicates(["ticker", "year", "board"])
              .select("ticker", "year", "board", (F.size("days") * len(DASHBOARD_METRICS)).alias("rows")))
    given = (stored.read("answers", ANSWERS_SCHEMA, view)
             .groupBy("ticker", "year", "board", utc_hour("received_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
             .join(boards, ["ticker", "year", "board"]).groupBy("hour", F.lit(DASHBOARD).alias("status"))
             .agg(F.sum("n").alias("answered"), F.sum(F.col("n") * F.col("rows")).alias("answer_rows")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return current_rates(spark, rates).join(given, ["hour", "status"], "left").select(
        "hour", "status", "requests", zero("answered"), zero("answer_rows"))
