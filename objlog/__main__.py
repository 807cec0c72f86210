"""Run one job from the command line.

    python -m objlog list
    python -m objlog speed_report /data/logs --show 20
    python -m objlog speed_report_from_hours /data/logs --arg date_from=2026-03-04 --arg hour_from=5
    python -m objlog traffic_by_bucket_day /data/logs --out /data/reports/traffic --format parquet

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
options (master, memory, ``spark.checkpoint.dir``) apply as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from objlog.plans import core, delivery, loads, reports, streams


def available_jobs() -> dict:
    """Every job taking ``(spark, root)`` with all other arguments defaulted."""
    jobs = {}
    for mod in (core, reports, delivery, loads, streams):
        for name in sorted(dir(mod)):
            f = getattr(mod, name)
            if not inspect.isfunction(f) or f.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(f).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                jobs[name] = f
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="objlog", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="dataset folder holding io_raw, up_raw, io_dump, buckets")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE",
                        help="an argument of the job, such as date_from=2026-03-04; may be repeated")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, f in jobs.items():
            doc = (inspect.getdoc(f) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing dataset folder; try 'list'")
    options = dict(a.split("=", 1) for a in args.arg if "=" in a)
    if len(options) < len(args.arg) or not options.keys() <= inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} takes {inspect.signature(jobs[args.job])}, as NAME=VALUE")
    options = {k: int(v) if v.isdecimal() else v for k, v in options.items()}
    spark = SparkSession.builder.appName(f"objlog-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root, **options)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
