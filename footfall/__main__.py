"""Run one job from the command line.

    python -m footfall <job> <folder> [--output PATH] [--format parquet|csv] [--show N]
    spark-submit footfall/__main__.py full_refresh /data/raw

``<job>`` is any function of the modules in :mod:`footfall.jobs` that
takes ``(spark, folder)``; ``--list`` prints them.  Without ``--output`` the
first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ("summaries", "feeds", "profiles", "quality", "series", "analysis", "network", "models", "streams")


def available_jobs() -> dict:
    jobs = {}
    for m in JOB_MODULES:
        mod = importlib.import_module(f"footfall.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="footfall", description="Run a footfall job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"footfall-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            from footfall.plans.export import CSV_OPTIONS

            writer.options(**CSV_OPTIONS).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
