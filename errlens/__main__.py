"""Run one errlens job from the command line.

    python -m errlens list
    python -m errlens top_files /data/errlens/tables --show 20
    python -m errlens import_error_files /data/errlens/tables --as-of "2026-01-14 12:00:00"
    python -m errlens export_rows /data/errlens/tables --out /data/exports/rows.parquet
    python -m errlens import_error_dir /data/app/errors --store /shared/errlens/store
    python -m errlens ignore_stored_types /shared/errlens/store --keys 3f2a... 90bc... --note "known"

A job is any run function of ``errlens.plans`` taking ``(spark, tables_dir)``, or
one that changes a store, whose tables carry over to the next run.
``--as-of`` sets the clock for jobs that take one; ``--out`` writes the result
as Parquet to a new path; ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from errlens.plans import browse, exports, extraction, health, history, importer, loglines, maintenance, redaction, reports, schedule, streams

MODULES = [reports, health, schedule, browse, exports, extraction, importer, loglines, maintenance, redaction, streams]
STORE_JOBS = [history.import_error_dir, history.ignore_stored_types, history.unignore_stored_types,
              history.mark_stored_analyzed]


def jobs() -> dict:
    """The jobs that change a store and every public run function over a tables folder, by name."""
    found = {fn.__name__: fn for fn in STORE_JOBS}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m errlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?",
                        help="folder holding <table>.parquet, the error files to import, or the store to change")
    parser.add_argument("--as-of", dest="as_of", help="clock, 'yyyy-MM-dd HH:mm:ss'")
    parser.add_argument("--store", dest="store_dir", help="store that import_error_dir imports into")
    parser.add_argument("--keys", nargs="+", help="fingerprints or occurrence ids to change in a store")
    parser.add_argument("--note", help="why error types are ignored")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; try: python -m errlens list")
    fn = available[args.job]
    params = list(inspect.signature(fn).parameters)[2:]
    kwargs = {name: getattr(args, name) for name in ("as_of", "store_dir", "keys", "note")
              if name in params and getattr(args, name)}
    for name, option in (("store_dir", "--store"), ("keys", "--keys")):
        if name in params and name not in kwargs:
            parser.error(f"{args.job} needs {option}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"errlens {args.job}").getOrCreate()
    if "keys" in kwargs:
        kwargs["keys"] = spark.createDataFrame([(key,) for key in args.keys], "key STRING")
    df = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
