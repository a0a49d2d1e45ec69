"""Command-line runner: ``python -m meteovisit JOB SOURCE_DIR [--out PATH] [--show N]``.

Runs one job over a landing folder.  With ``--out`` the result is written
as Parquet; otherwise its row count (and with ``--show`` the first rows) is
printed.  ``python -m meteovisit --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from meteovisit.plans import analytics, core, reports, streams, warehouse, weather

MODULES = (core, reports, weather, analytics, warehouse, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="meteovisit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a further argument of the job, e.g. start=2015-01-01 (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR (see --list)")
    from meteovisit.session import build_session

    spark = build_session(args.master, app_name=f"meteovisit-{args.job}")
    result = available[args.job](spark, args.source_dir, **dict(pair.split("=", 1) for pair in args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
        if args.show:
            result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
