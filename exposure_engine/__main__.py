"""Command line: run one job over a folder of tables and write its result.

    python -m exposure_engine list
    python -m exposure_engine run <job> <base_dir> <out_path> [--format parquet|csv|json] [--master local[8]]

On a cluster submit the same module with ``spark-submit``; the session then
takes its master and settings from the launcher.
"""

from __future__ import annotations

import argparse
import sys

from exposure_engine.plans.catalog import JOBS
from exposure_engine.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="exposure_engine")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding <table>.parquet")
    run.add_argument("out_path", help="where the result is written")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:36s} {summary}")
        return 0
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.base_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
