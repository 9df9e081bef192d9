"""Command line: build or refresh the history store, answer requests, show a dashboard.

Run with ``spark-submit -m candlewick ...`` or ``python -m candlewick ...``::

    candlewick build   --feed data/*.csv --feed-format csv --store out/store --quarantine out/quarantine
    candlewick refresh --feed feed.parquet --store out/store
    candlewick answer  --requests request_log.parquet --store out/store --out out/answers
    candlewick dashboard --store out/store --ticker XQZA --year 2023
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.dashboard import dashboard, ticker_year_days
from candlewick.plans import jobs
from candlewick.session import build_session
from candlewick.sources.feed import read_feed_csv, read_feed_table
from candlewick.sources.requests import read_request_log
from candlewick.sources.store import HistoryStore


def _feed(spark: SparkSession, args) -> DataFrame:
    if args.feed_format == "csv":
        return read_feed_csv(spark, args.feed, ingested_at=args.ingested_at)
    return read_feed_table(spark, args.feed[0] if len(args.feed) == 1 else args.feed)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="candlewick", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "refresh"):
        c = sub.add_parser(name)
        c.add_argument("--feed", nargs="+", required=True, help="feed files or folders")
        c.add_argument("--feed-format", choices=["parquet", "csv"], default="parquet")
        c.add_argument("--ingested-at", default=None, help="load time of CSV files (UTC)")
        c.add_argument("--store", required=True)
        c.add_argument("--buckets", type=int, default=None)
        if name == "build":
            c.add_argument("--quarantine", required=True)
    a = sub.add_parser("answer")
    a.add_argument("--requests", required=True)
    a.add_argument("--store", required=True)
    a.add_argument("--out", required=True, help="folder for the answers (must not exist)")
    d = sub.add_parser("dashboard")
    d.add_argument("--store", required=True)
    d.add_argument("--ticker", required=True)
    d.add_argument("--year", type=int, required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> object:
    args = parser().parse_args(argv)
    spark = spark or build_session(app_name=f"candlewick-{args.command}")
    if args.command == "build":
        return jobs.build_history(spark, _feed(spark, args), args.store, args.quarantine, args.buckets)
    if args.command == "refresh":
        return jobs.refresh_history(spark, _feed(spark, args), HistoryStore(spark, args.store, args.buckets))
    if args.command == "answer":
        answers = jobs.serve_requests(read_request_log(spark, args.requests),
                                      HistoryStore(spark, args.store).read())
        answers.write.mode("errorifexists").parquet(args.out)
        return args.out
    panels = dashboard(ticker_year_days(HistoryStore(spark, args.store).lookup(args.ticker),
                                        args.ticker, args.year)).orderBy("pos", "panel", "metric")
    panels.show(panels.count(), truncate=False)
    return panels
