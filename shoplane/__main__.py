"""Command line: run a job or a named query, e.g. under ``spark-submit``.

    python -m shoplane refresh --tables DIR --out DIR [--format csv|parquet]
    python -m shoplane flat-job --tables DIR --out DIR [--format csv|parquet]
    python -m shoplane land --tables DIR --out DIR [--feed NAME ...]
    python -m shoplane stream --tables DIR --out DIR [--gold cumulative|latest_batch] [--follow]
    python -m shoplane stream --servers HOSTS --topic NAME --out DIR --follow
    python -m shoplane query NAME --tables DIR [--out DIR]

``--tables`` is the folder of ``<name>.parquet`` tables (or, for ``land``
and with ``--format csv``, of ``<feed>`` CSV folders).  ``stream`` ends once the
messages at hand are processed; with ``--follow`` its layers run until stopped.
``query`` writes the result as Parquet under ``--out`` when given, else shows
the first rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shoplane.plans import explore, jobs, lineage, quality, sales, stream
from shoplane.schemas import ORDER_FEED
from shoplane.session import RECOMMENDED_CONF
from shoplane.sources.files import csv_scan
from shoplane.sources.ingest import ingest_all
from shoplane.sources.tables import BATCH_FEEDS, read_table, table_path
from shoplane.sources.topic import kafka_source, message_file_source
from shoplane.streaming.medallion import StreamLayout, run_medallion, run_until_stopped, start_medallion

MODULES = [sales, quality, explore, lineage, stream, jobs]


def named_query(name: str):
    for module in MODULES:
        for candidate in (f"{name}_query", name):
            fn = getattr(module, candidate, None)
            if callable(fn) and fn.__module__ == module.__name__:
                return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplane")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "flat-job", "land", "stream", "query"):
        p = sub.add_parser(command)
        if command == "query":
            p.add_argument("name")
        p.add_argument("--tables", required=command != "stream")
        p.add_argument("--out", required=command != "query")
        if command == "land":
            p.add_argument("--feed", nargs="+", default=BATCH_FEEDS, choices=BATCH_FEEDS)
        if command in ("refresh", "flat-job"):
            p.add_argument("--format", default="parquet", choices=["csv", "parquet"])
        if command == "stream":
            p.add_argument("--gold", default="cumulative", choices=["cumulative", "latest_batch"])
            p.add_argument("--follow", action="store_true")
            p.add_argument("--servers")
            p.add_argument("--topic")
    args = parser.parse_args(argv)
    if args.command == "stream" and not (args.tables or (args.servers and args.topic)):
        parser.error("stream needs --tables, or --servers and --topic")
    spark = SparkSession.builder.appName(f"shoplane-{args.command}").config(map=RECOMMENDED_CONF).getOrCreate()
    if args.command == "refresh":
        feeds = {f: (table_path(args.tables, f) if args.format == "parquet" else f"{args.tables}/{f}")
                 for f in ["order_lines", "customer_feed", "product_feed"]}
        jobs.curated_refresh(spark, feeds, jobs.Warehouse(args.out), args.format, multi_line=True).show()
    elif args.command == "flat-job":
        orders = (read_table(spark, args.tables, "order_feed") if args.format == "parquet"
                  else csv_scan(spark, f"{args.tables}/order_feed", ORDER_FEED, multi_line=True))
        jobs.flat_orders_job(spark, orders, jobs.Warehouse(args.out)).show()
    elif args.command == "land":
        ingest_all(spark, {f: f"{args.tables}/{f}" for f in args.feed}, args.out, multi_line=True).show()
    elif args.command == "stream":
        messages = (kafka_source(spark, args.servers, args.topic) if args.topic
                    else message_file_source(spark, table_path(args.tables, "order_messages")))
        if args.follow:
            run_until_stopped(start_medallion(spark, messages, StreamLayout(args.out), args.gold))
        else:
            run_medallion(spark, messages, StreamLayout(args.out), args.gold).show()
    else:
        result = named_query(args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main()
