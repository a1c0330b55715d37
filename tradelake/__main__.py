"""Run one job over a folder of tables: ``python -m tradelake <job> <folder> [--out PATH] [--show N]``.

The result is written as Parquet to ``--out`` when given, else its first rows
are printed. ``python -m tradelake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradelake.plans import jobs
from tradelake.session import local_session

HELPERS = {"table", "messages_trades", "messages_clean_trades", "summary_of_trades", "tested_tables"}


def job_names() -> list[str]:
    """Names of the jobs that take a session and a folder of tables."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or print its result."""
    parser = argparse.ArgumentParser(prog="python -m tradelake", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = local_session(args.master) if args.master else local_session()
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
