"""Run one job from the command line.

    python -m aforo --tables /data/landed --job climate_master [--show 20]
    python -m aforo --list

The session comes from ``spark-submit`` settings; published tables go to
``spark.aforo.output.dir`` (or the warehouse folder).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from aforo.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aforo", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", help="folder holding the landed tables as NAME.parquet")
    parser.add_argument("--job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.tables or not args.job:
        parser.error("--tables and --job are required")
    spark = SparkSession.builder.appName(f"aforo-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.tables)
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
