"""Run one job from the command line.

    python -m termgrid schedule_matrix /data/tables --out /shared/reports/matrix
    python -m termgrid --list

The session comes from ``spark-submit`` settings (or a local default); the
job's shared work folder is the session's checkpoint directory, which must
be set on a cluster (``--conf spark.checkpoint.dir=...``).  With ``--out``
the result is written there as Parquet; otherwise its first rows are shown.
Reports and request checks follow the date given with ``--as-of``; ``--term``,
once for each term, chooses a report's terms instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from termgrid import jobs


def job_names() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(jobs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="current date, as YYYY-MM-DD")
    parser.add_argument("--term", action="append", dest="terms", help="term to report, such as 'Fall 2026'")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = " ".join((getattr(jobs, f"run_{name}").__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")
    job = getattr(jobs, f"run_{args.job}")
    options = {name: getattr(args, name) for name in ("as_of", "terms") if getattr(args, name) is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    from termgrid.session import configure

    spark = configure(SparkSession.builder.appName(f"termgrid-{args.job}").getOrCreate())
    result = job(spark, args.source_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
