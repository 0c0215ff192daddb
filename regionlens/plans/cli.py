"""Command line for the scheduled jobs, for ``spark-submit`` or a scheduler.

    spark-submit regionlens/plans/cli.py backfill --events PATH --lookup PATH --db NAME [--start D] [--as-of D]
    spark-submit regionlens/plans/cli.py refresh  --events PATH --db NAME [--as-of D] [--days N]
    spark-submit regionlens/plans/cli.py resume   --events PATH --lookup PATH --db NAME [--start D] [--as-of D]
    spark-submit regionlens/plans/cli.py lookup   --lookup PATH --db NAME
    spark-submit regionlens/plans/cli.py remap    --events PATH --lookup PATH --db NAME [--as-of D] [--days N]

``--as-of`` defaults to today, as a daily schedule wants.  The session comes
from ``SparkSession.builder.getOrCreate()``, so cluster settings apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from regionlens.plans import jobs
from regionlens.sources.lookup import read_region_map


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="regionlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, events: bool, lookup: bool, window: bool, start: bool) -> None:
        p = sub.add_parser(name)
        p.add_argument("--db", required=True, help="namespace holding the tables")
        if events:
            p.add_argument("--events", required=True, help="raw event shards (Parquet)")
        if lookup:
            p.add_argument("--lookup", required=True, help="hand-edited lookup rows (Parquet)")
        if start:
            p.add_argument("--start", default=jobs.BACKFILL_START, help="first shard date, yyyy-MM-dd")
        if events:
            p.add_argument("--as-of", dest="as_of", default=None, help="run date, yyyy-MM-dd (default today)")
        if window:
            p.add_argument("--days", type=int, default=jobs.REFRESH_DAYS, help="days before the run date to redo")

    command("backfill", events=True, lookup=True, window=False, start=True)
    command("resume", events=True, lookup=True, window=False, start=True)
    command("refresh", events=True, lookup=False, window=True, start=False)
    command("remap", events=True, lookup=True, window=True, start=False)
    command("lookup", events=False, lookup=True, window=False, start=False)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"regionlens-{args.command}").getOrCreate()
    lookup = read_region_map(spark, args.lookup) if hasattr(args, "lookup") else None
    if args.command == "backfill":
        result = jobs.full_backfill(spark, args.events, lookup, args.db, args.start, args.as_of)
    elif args.command == "resume":
        result = jobs.resume_backfill(spark, args.events, lookup, args.db, args.start, args.as_of)
    elif args.command == "refresh":
        result = jobs.refresh_recent(spark, args.events, args.db, args.as_of, args.days)
    elif args.command == "remap":
        result = jobs.remap_and_refresh(spark, args.events, lookup, args.db, args.as_of, args.days)
    else:
        result = jobs.build_region_map(lookup, args.db)
    print(f"{args.command}: {args.db} holds {result.count()} rows in the written table")
    return 0


if __name__ == "__main__":
    sys.exit(main())
