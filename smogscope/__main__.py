"""Command line: run one job over a data folder and show or save its result.

    python -m smogscope list
    python -m smogscope largest_weekly_change /data/aqi --show 20
    python -m smogscope cleanest_counties /data/aqi --explain
    python -m smogscope word_count /data/aqi --out /data/results/word_count --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys

from smogscope import jobs
from smogscope.session import build_session


def available_jobs() -> dict:
    """Every public function of :mod:`smogscope.jobs` taking (spark, data_dir), some also ``out``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smogscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files, or readings CSV (a path ending in .csv)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="save the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--replace", action="store_true", help="replace an existing --out folder")
    parser.add_argument("--report", help="folder for the files that the job itself writes, such as a report")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.job == "list":
        for name in sorted(found):
            print(name)
        return 0
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = build_session(master=args.master)
    takes_out = "out" in inspect.signature(found[args.job]).parameters
    if args.report and not takes_out:
        parser.error(f"{args.job} writes no files of its own")
    result = found[args.job](spark, args.data_dir, **({"out": args.report} if args.report else {}))
    if args.explain:
        result.explain("formatted")
    elif args.out:
        mode = "overwrite" if args.replace else "errorifexists"
        result.write.mode(mode).format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
