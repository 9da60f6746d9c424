"""Run one job from the command line: ``python -m pawgrid JOB ROOT [--out PATH]``.

JOB is a job name without its ``_job`` suffix (for example
``convenience_index``); ROOT is the folder holding the input tables. With
``spark-submit`` the session comes from the cluster; otherwise a local one is
started. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import sys

from pyspark.sql import SparkSession

from pawgrid.session import apply_settings, local_session, scale_settings

JOB_MODULES = ["pawgrid.plans.convenience", "pawgrid.plans.attraction", "pawgrid.plans.cleaning",
               "pawgrid.plans.discovery", "pawgrid.plans.curation", "pawgrid.plans.population",
               "pawgrid.plans.registry", "pawgrid.plans.reports", "pawgrid.streaming.registry_stream"]


def available_jobs() -> dict:
    """Job name (without ``_job``) -> function taking (spark, root)."""
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.endswith("_job") and fn.__module__ == name:
                jobs[fname[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pawgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. convenience_index")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result to this new path (Parquet unless --format says otherwise)")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    parser.add_argument("--input-bytes", type=int, help="input size, to size shuffle partitions and splits")
    parser.add_argument("--cores", type=int, default=8, help="executor cores in total, with --input-bytes")
    parser.add_argument("--list", action="store_true", help="list the available jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and the input folder")
    # Under spark-submit the JVM is already up and hands its gateway to Python.
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = SparkSession.getActiveSession() or (SparkSession.builder.getOrCreate() if submitted
                                                else local_session("pawgrid"))
    if args.input_bytes:
        apply_settings(spark, scale_settings(args.input_bytes, args.cores))
    result = jobs[args.job](spark, args.root)
    if args.out:
        # An existing output path is never replaced: the write fails instead.
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
