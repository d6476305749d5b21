"""Command line for the scheduled jobs, for use with ``spark-submit``.

    spark-submit --py-files vitrine.zip vitrine/__main__.py daily --root s3a://logs --store s3a://rankings
    python -m vitrine backfill --root /data/ads --start 2024-11-29 --end 2024-12-31 --out /data/backfill

Each command runs one job of :mod:`vitrine.plans` on the session that
``spark-submit`` (or the local default) provides and prints a one-line summary.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from vitrine.session import SESSION_SETTINGS

    builder = SparkSession.builder.appName("vitrine")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    from vitrine.plans import batch, lookups, uploads
    from vitrine.plans.common import REPORT_DATE, SCHEDULE_END, SCHEDULE_START
    from vitrine.sources.store import RankingStore

    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "rerun", "publish", "catch-up", "backfill", "ingest", "dedupe"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True, help="folder holding <table>.parquet or <table>.csv inputs")
        p.add_argument("--store", help="ranking store folder (daily, rerun, publish, catch-up, dedupe)")
        p.add_argument("--run-date", help="run date YYYY-MM-DD (daily, rerun, publish)")
        p.add_argument("--start", default=SCHEDULE_START, help="first date of a range, or of an empty store (daily)")
        p.add_argument("--end", default=SCHEDULE_END)
        p.add_argument("--out", help="output folder for snapshots and staged batches")
        p.add_argument("--uploads", help="upload log whose rows count too (daily); the output folder of ingest")
        p.add_argument("--no-filtered-snapshot", action="store_true", help="daily: skip writing the filtered logs")
    args = parser.parse_args(argv)

    spark = _session()
    store = RankingStore(spark, args.store) if args.store else None
    if args.command in ("daily", "rerun", "publish", "catch-up", "dedupe") and store is None:
        parser.error(f"{args.command} needs --store")
    if args.command == "daily":
        result = batch.daily_rankings(
            spark, args.root, store, args.run_date, out=args.out, filtered_snapshot=not args.no_filtered_snapshot, first=args.start,
            uploads=args.uploads,
        )
    elif args.command == "rerun":
        result = batch.rerun_daily_rankings(spark, args.root, store, args.run_date or REPORT_DATE, out=args.out)
    elif args.command == "publish":
        result = batch.publish_rankings(spark, args.root, store, args.run_date or REPORT_DATE, out=args.out)
    elif args.command == "catch-up":
        result = batch.catch_up_missed_runs(spark, args.root, store, args.start, args.end, out=args.out)
    elif args.command == "backfill":
        result = batch.backfill_rankings(spark, args.root, args.start, args.end, out=args.out)
    elif args.command == "dedupe":
        result = lookups.dedupe_published_rankings(spark, args.root, store)
    else:
        result = uploads.ingest_csv_uploads(spark, args.root, out=args.out)
    summary = {r["model"] if "model" in r else "rows": r["n"] for r in _counts(result)}
    print(json.dumps({"command": args.command, "rows": summary}))
    return 0


def _counts(df):
    from pyspark.sql import functions as F

    if "model" in df.columns:
        return df.groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()
    return df.agg(F.count(F.lit(1)).alias("n")).collect()


if __name__ == "__main__":
    sys.exit(main())
