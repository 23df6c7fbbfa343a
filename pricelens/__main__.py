"""Run one job from the command line.

    python -m pricelens best_offers /data/pricelists
    python -m pricelens order_session /data/pricelists --out /shared/out/session
    python -m pricelens --list

The job's result is shown (first rows) or, with ``--out``, written there as
Parquet; jobs that write files of their own put them under ``--out`` too.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import analysis, comparison, documents, estimates, exports, orders, registration
from .plans import replacements, streams, suggestions

_MODULES = (
    comparison, orders, analysis, exports, replacements, suggestions, registration, documents, estimates, streams,
)
# Building blocks the jobs share, not jobs of their own.
_HELPERS = {"inputs", "edits", "edited_worksheet", "worksheet"}


def jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...)`` of the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelens", description="Run a pricelens job on Spark.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder (the job's files and its result as Parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job!r}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pricelens-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {}
    if args.out and "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = f"{args.out.rstrip('/')}/files"
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/result")
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
