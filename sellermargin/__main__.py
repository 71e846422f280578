"""Run one job from the command line.

    python -m sellermargin daily_profitability /data/seller --start 2024-01-01 --end 2024-03-31
    python -m sellermargin sku_profitability /data/seller --marketplaces HBX KLN --out /data/out/skus
    python -m sellermargin --list

Without ``--out`` the first rows are printed; with it the whole result is written as
Parquet to a new folder (an existing folder is an error, never overwritten).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sellermargin.plans import jobs

FILTER_OPTIONS = ("start", "end", "marketplaces", "sku", "page", "page_size", "k", "zone", "refresh")


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m sellermargin", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for each seller table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--marketplaces", nargs="*")
    parser.add_argument("--sku")
    parser.add_argument("--page", type=int)
    parser.add_argument("--page-size", dest="page_size", type=int)
    parser.add_argument("-k", type=int)
    parser.add_argument("--zone")
    parser.add_argument("--refresh", action="store_true", default=None)
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names():
        print(f"unknown job {args.job!r}; see --list", file=sys.stderr)
        return 2
    if not args.tables:
        print("the tables folder is required", file=sys.stderr)
        return 2
    from sellermargin.session import build_session

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    options = {name: getattr(args, name) for name in FILTER_OPTIONS if getattr(args, name) is not None}
    unknown = sorted(set(options) - set(accepted))
    if unknown:
        print(f"{args.job} does not take: {', '.join(unknown)}", file=sys.stderr)
        return 2
    spark = build_session(app_name=f"sellermargin-{args.job}", master=args.master)
    result = fn(spark, args.tables, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
