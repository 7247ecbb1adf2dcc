"""Command line: ``python -m tavola list`` or ``python -m tavola run <job> <feeds> <output>``.

``run`` reads the feeds from a folder of ``<table>.parquet`` files, runs the job
and writes its result as parquet to a new output folder (it refuses an
existing one). The Spark session comes from the usual ``spark-submit`` or
``pyspark`` configuration; jobs that keep tables need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tavola.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tavola")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("feeds", help="folder holding the <table>.parquet feeds")
    run.add_argument("output", help="new folder for the result (parquet)")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see `python -m tavola list`")
    spark = SparkSession.builder.appName(f"tavola {args.job}").getOrCreate()
    jobs[args.job](spark, args.feeds).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
