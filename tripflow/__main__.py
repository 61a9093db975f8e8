"""Run one job from the command line.

    python -m tripflow JOB FOLDER [--out PATH] [--show N] [--root PATH] [--set NAME=VALUE ...]
    spark-submit --py-files tripflow.zip tripflow/__main__.py JOB FOLDER --out PATH

JOB is a job of ``tripflow.entrypoints`` (see ``--list``), FOLDER the folder
of source tables.  With ``--out`` the result is written as Parquet there
(replacing it); otherwise the first N rows are shown.  ``--set`` gives the
job's other parameters, such as ``raw_dir`` (a folder of monthly files),
``zone_csv`` or ``max_removed_share``.  A gated refresh that a
check stopped exits with an error.  The session comes from
the environment (``spark-submit`` settings or ``SparkSession.builder``).
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import SparkSession

from tripflow import entrypoints


def jobs() -> dict:
    """Jobs runnable from the command line: functions of (spark, folder) in tripflow.entrypoints."""
    out = {}
    for name, fn in vars(entrypoints).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != entrypoints.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and name not in {"sources", "built_lakehouse", "bronze_lakehouse", "lakehouse_of", "previous_lakehouse", "refreshed"}:
            out[name] = fn
    return dict(sorted(out.items()))


def parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE as a pair; numbers, lists and the like are read as such, anything else is text."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, and write or show its result."""
    parser = argparse.ArgumentParser(prog="tripflow", description="Run one tripflow job over a folder of source tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--root", help="use the stored lakehouse at this path instead of building a fresh one")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.folder:
        parser.error("FOLDER is required")
    spark = SparkSession.builder.appName(f"tripflow-{args.job}").getOrCreate()
    job = available[args.job]
    options = dict(parameter(x) for x in args.set) | ({"root": args.root} if args.root else {})
    try:
        inspect.signature(job).bind(spark, args.folder, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    failed = {"gated_refresh": "blocking AND NOT passed", "gated_refresh_blocked": "blocking AND NOT passed", "existing_lakehouse_refresh": "NOT run_succeeded"}
    if args.job in failed and not result.where(failed[args.job]).isEmpty():
        raise SystemExit(f"{args.job}: a blocking check failed; the run stopped there")


if __name__ == "__main__":
    main()
