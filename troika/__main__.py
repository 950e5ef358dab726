"""Command line: run one job over a folder of Parquet tables and print its rows.

    python -m troika <job> <tables_dir> [--limit N] [--cores N] [--out DIR] [--as-of DATE]
    python -m troika --list

``--out`` names the output folder of jobs that write one (``build_reports``,
``ingest_raw_datasets``); rerunning ``build_reports`` with the same folder
resumes it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from troika import jobs
from troika.session import local_session


def available_jobs() -> dict:
    """Every public job function of ``troika.jobs`` taking (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="troika", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--limit", type=int, default=20, help="rows to print (the job itself runs in full)")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--out", help="output folder, for jobs that take one")
    parser.add_argument("--as-of", dest="as_of", help="as-of date (YYYY-MM-DD), for jobs that take one")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in found or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    fn = found[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.out:
        name = next((n for n in ("out_dir", "stage_dir") if n in params), None)
        if name is None:
            parser.error(f"{args.job} takes no output folder")
        kwargs[name] = args.out
    if args.as_of:
        if "as_of" not in params:
            parser.error(f"{args.job} takes no as-of date")
        kwargs["as_of"] = args.as_of
    spark = local_session(cores=args.cores)
    df = fn(spark, args.tables_dir, **kwargs)
    df.show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
