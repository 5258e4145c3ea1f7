"""Command line: run one job over a folder of feed tables and write its result.

    python -m carepulse list
    python -m carepulse risk_score_mart s3://bucket/feeds/ s3://bucket/out/risk_score \\
        --work-dir s3://bucket/carepulse-work

The session is the one ``spark-submit`` provides (or a new one). The work
folder is taken from ``--work-dir``, else from the session's
``spark.checkpoint.dir``. The result is written as Parquet to the output path,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carepulse.plans import blocks, catalog, changes, daily, jobs


def available_jobs() -> dict:
    """Every job of the library that takes (spark, data_dir)."""
    found = {}
    for module in (jobs, blocks, catalog, changes):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    found["daily_risk_run"] = daily.daily_risk_run_job
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carepulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("data_dir", nargs="?", help="folder holding the feed tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--work-dir", help="shared folder for intermediate outputs")
    parser.add_argument("--root", help="folder where the daily job's tables live from run to run")
    parser.add_argument("--run-ts", help="run time of the daily job, yyyy-MM-dd HH:mm:ss")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir or not args.output:
        parser.error("give a known job name, a data folder and an output path (see 'list')")

    from pyspark.sql import SparkSession

    from carepulse.sources.storage import WORK_DIR_CONF

    builder = SparkSession.builder.appName(f"carepulse-{args.job}")
    if args.work_dir:
        builder = builder.config(WORK_DIR_CONF, args.work_dir).config("spark.checkpoint.dir", args.work_dir)
    spark = builder.getOrCreate()
    if args.work_dir:
        spark.conf.set(WORK_DIR_CONF, args.work_dir)
        spark.sparkContext.setCheckpointDir(f"{args.work_dir.rstrip('/')}/checkpoints")
    given = {k: v for k, v in (("root", args.root), ("run_ts", args.run_ts)) if v}
    registry[args.job](spark, args.data_dir, **given).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
