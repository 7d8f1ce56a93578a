"""Command line for the rental warehouse loads.

    python -m starwright --warehouse PATH load-date 2023-01-01 730
    python -m starwright --warehouse PATH full-load SOURCE_DIR "2023-07-01 00:00:00"
    python -m starwright --warehouse PATH update-staging SOURCE_DIR "2023-07-01 00:00:00"
    python -m starwright --warehouse PATH update-core
    python -m starwright --warehouse PATH fact-delete
    python -m starwright --warehouse PATH reset
    python -m starwright --warehouse PATH counts

The Spark session comes from the environment (spark-submit or a local
default).  Each command is one committed warehouse run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starwright.plans import jobs, loads, rental
from starwright.plans.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starwright")
    parser.add_argument("--warehouse", required=True, help="warehouse root (shared storage)")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load-date", help="append nm + 1 calendar days from start")
    p.add_argument("start")
    p.add_argument("nm", type=int)
    for name in ("full-load", "update-staging"):
        p = sub.add_parser(name, help="load the sources as read at a load time")
        p.add_argument("source_dir")
        p.add_argument("run_ts")
    sub.add_parser("update-core", help="merge staged deltas and rebuild the facts")
    sub.add_parser("fact-delete", help="empty both facts")
    sub.add_parser("reset", help="empty every staging and core table and the log")
    sub.add_parser("counts", help="row counts of the committed tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("starwright").getOrCreate()
    wh = Warehouse(spark, args.warehouse)
    if args.command == "load-date":
        loads.load_date(wh, args.start, args.nm)
    elif args.command == "full-load":
        loads.full_load(wh, jobs.sources_at(spark, args.source_dir, args.run_ts), args.run_ts)
    elif args.command == "update-staging":
        loads.update_staging(wh, jobs.sources_at(spark, args.source_dir, args.run_ts), args.run_ts)
    elif args.command == "update-core":
        loads.update_core(wh)
    elif args.command == "fact-delete":
        loads.fact_delete(wh)
    elif args.command == "reset":
        loads.reset(wh)
    names = [n for n in (*rental.STAGING_TABLES, *rental.CORE_TABLES) if wh.has(n)]
    if names:
        loads.row_counts(wh, names).show(len(names), truncate=False)


if __name__ == "__main__":
    main()
