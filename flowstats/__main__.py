"""Run a packaged job from the command line.

    python -m flowstats --list
    python -m flowstats anova_sweep /data/process            # show the result
    python -m flowstats trend_sweep /data/process --out /data/out/trends --format csv

A job reads the Parquet tables of the given folder (``state_log``,
``worklist``, ``periods``, ``category_samples``, ``trend_points``) and uses
the standard settings of :mod:`flowstats.jobs.settings`.  Jobs that write
(``*_job``, ``*_upsert``, ingest and streams) write below the folder named by
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flowstats.jobs import analyses, causes, changes, log_views, outputs, samples, streams, workflows

MODULES = [log_views, samples, analyses, outputs, streams, workflows, changes, causes]


def available_jobs() -> dict:
    """Every function of the job modules that takes (spark, data_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowstats", description="Run a flowstats job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"flowstats-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
