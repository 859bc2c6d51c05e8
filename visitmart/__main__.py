"""Command line: run the mart jobs and reports.

    python -m visitmart build    --inputs DIR --target PATH
    python -m visitmart range    --inputs DIR --target PATH --start 2024-02-01 --end 2024-02-29
    python -m visitmart apply    --inputs DIR --target PATH --start 2024-03-10 --end 2024-04-05
    python -m visitmart append   --inputs DIR --target PATH
    python -m visitmart backfill --inputs DIR --target PATH [--max-months N]
    python -m visitmart diff     --staging PATH --target PATH --start 2024-02-01 --end 2024-02-29 --out PATH
    python -m visitmart report   --inputs DIR --name monthly_channel_conversions --out PATH

On a cluster: spark-submit --py-files visitmart.zip visitmart/__main__.py <command> ...

``--inputs`` is the folder holding visits, mrf_dict, goals and channel_rules.
Reports are written as Parquet; jobs that stage data use spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from visitmart import jobs
from visitmart.plans import store
from visitmart.sources.tables import load_inputs

REPORTS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
)


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="visitmart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "range", "apply", "append", "backfill"):
        s = sub.add_parser(name)
        s.add_argument("--inputs", required=True)
        s.add_argument("--target", required=True)
        if name in ("range", "apply"):
            s.add_argument("--start", required=True)
            s.add_argument("--end", required=True)
        if name == "backfill":
            s.add_argument("--max-months", type=int, default=None)
    d = sub.add_parser("diff")
    d.add_argument("--staging", required=True)
    d.add_argument("--target", required=True)
    d.add_argument("--start", required=True)
    d.add_argument("--end", required=True)
    d.add_argument("--out", required=True)
    r = sub.add_parser("report")
    r.add_argument("--inputs", required=True)
    r.add_argument("--name", required=True, choices=REPORTS)
    r.add_argument("--out", required=True)
    r.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"visitmart-{args.command}").getOrCreate()
    if args.command == "diff":
        store.staging_vs_mart(spark, args.staging, args.target, args.start, args.end).write.mode(
            "errorifexists"
        ).parquet(args.out)
        return 0
    if args.command == "report":
        getattr(jobs, args.name)(spark, args.inputs).write.mode(args.mode).parquet(args.out)
        return 0
    inputs = load_inputs(spark, args.inputs)
    if args.command == "build":
        store.build_mart(spark, inputs, args.target)
    elif args.command == "range":
        store.build_mart_range(spark, inputs, args.target, args.start, args.end)
    elif args.command == "apply":
        store.apply_range(spark, inputs, args.target, args.start, args.end)
    elif args.command == "append":
        store.append_new_days(spark, inputs, args.target)
    elif args.command == "backfill":
        store.resume_monthly_backfill(spark, inputs, args.target, args.max_months)
    return 0


if __name__ == "__main__":
    sys.exit(main())
