"""Command line: run one plan over a folder of landed tables.

    python -m contrail list
    spark-submit --py-files contrail.zip contrail/__main__.py run emission_reports /data/landed
    python -m contrail run co2_by_airline /data/landed --output /data/reports/by_airline --format csv
    python -m contrail run flight_emissions /data/landed --show 20

Without ``--output`` or ``--show`` the plan runs to completion and its row
count is printed.  Jobs that write (logs, archives, reports, streams) keep
their outputs under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from contrail.catalog import plans


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail", description="Run contrail plans on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list plan names")
    run = sub.add_parser("run", help="run one plan")
    run.add_argument("plan")
    run.add_argument("tables_dir", help="folder holding <table>.parquet for each landed table")
    run.add_argument("--output", help="write the result here (fails if it exists)")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    available = plans()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.plan not in available:
        parser.error(f"unknown plan {args.plan!r}; see 'contrail list'")

    spark = SparkSession.builder.appName(f"contrail {args.plan}").getOrCreate()
    result = available[args.plan](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.plan}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
