"""Run one job from the command line.

    python -m bazaarflow JOB DATA_DIR [--out OUT_DIR] [--show N] [--master URL]

Reads the tables under DATA_DIR, runs JOB and either writes its result as
Parquet to OUT_DIR or prints its first N rows.  ``python -m bazaarflow
--list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bazaarflow import jobs
from bazaarflow.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        named = [p.name for p in params[:2]] == ["spark", "data_dir"]
        if named and all(p.default is not p.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bazaarflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
