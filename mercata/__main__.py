"""Command line: list the jobs, or run one over a folder of raw tables and store its result.

    python -m mercata list
    python -m mercata run closing_balances --tables /data/raw --out /data/reports/closing_balances
    python -m mercata run streaming_runner_status --tables /data/raw --out /data/reports/status --state /data/state/status

With spark-submit: ``spark-submit --py-files mercata.zip -m mercata run ...`` or
an equivalent launcher script that calls ``main()``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import mercata.plans
from mercata.session import apply_scale_defaults


OPTIONS = {
    "state": "folder in which the job keeps what it goes on from in its next run",
    "delivery": "name of the rows in the tables; rows sent again under one name are stored once",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of ``mercata.plans`` that takes (spark, folder) and perhaps some of ``OPTIONS``, by name."""
    found = {}
    for info in pkgutil.iter_modules(mercata.plans.__path__):
        mod = importlib.import_module(f"mercata.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and \
                    [p for p in inspect.signature(fn).parameters if p not in OPTIONS] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mercata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    for option, purpose in OPTIONS.items():
        run.add_argument(f"--{option}", help=purpose)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip()
            print(f"{name}: {doc.splitlines()[0] if doc else '(no description)'}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    options = {name: getattr(args, name) for name in OPTIONS if getattr(args, name)}
    if unknown := options.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take --{min(unknown)}")
    spark = SparkSession.builder.appName(f"mercata-{args.job}").getOrCreate()
    apply_scale_defaults(spark)
    registry[args.job](spark, args.tables, **options).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
