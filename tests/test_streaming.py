import datetime as dt

from builders import feed_df, request_log_df, tiny_feed
from candlewick.operators import cleaning, indicators
from candlewick.operators.history import pack_history
from candlewick.streaming import requests as request_stream


def _ramp_lines(n, source_file, ingested_at, start_line=0, close_shift=0.0, first_day=0):
    rows = []
    for i in range(first_day, first_day + n):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        price = 10.0 + i + close_shift
        rows.append((str(start_line + i), "RMP", day.isoformat(), str(price), str(price + 1),
                     str(price - 1), str(price), "1000", source_file, ingested_at))
    return rows


def _plain_changes(spark, feed):
    """Load day by load day: all indicators before and after, and which rows a change reaches."""
    rows = feed.collect()
    found, before = [], {}
    for day in sorted({r.ingested_at.date() for r in rows}):
        known = feed_df(spark, [tuple(r) for r in rows if r.ingested_at.date() <= day])
        bars = {(r.ticker, r.date): tuple(r)[2:] for r in cleaning.clean_bars(known).collect()}
        table = {(r.ticker, r.date): tuple(r)[2:] for r in indicators.indicator_table(cleaning.clean_bars(known)).collect()}
        keys = sorted(bars)
        for at, key in enumerate(keys):
            change = "insert" if key not in before else "replace" if before[key] != bars[key] else None
            near = [k for k in keys[max(0, at - 100):at] if k[0] == key[0] and before.get(k) != bars[k]]
            if change or near:
                found.append((day, *key, change or "follow", *table[key]))
        before = bars
    return sorted(found)


def test_a_request_batch_is_written_in_few_files(spark, scratch):
    store = pack_history(indicators.indicator_table(cleaning.clean_bars(tiny_feed(spark))))
    request_log_df(spark, ["AAA,2020", "ONE,2020"] * 50).write.parquet(f"{scratch}/requests")
    answers = request_stream.StreamTables(f"{scratch}/answers")
    request_stream.start_request_answers(spark, f"{scratch}/requests", store, answers).awaitTermination()
    written = answers.open(spark).read("answers", request_stream.ANSWERS_SCHEMA)
    assert written.count() == 100
    assert len(written.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
