"""Run one job from the command line.

    python -m tillroll <job> <data_dir> [--out PATH] [--show N] [--set NAME=VALUE ...]

``<job>`` is a job name from ``tillroll.jobs`` (for example
``delivery_speed`` or ``customer_total_spend``); ``--list`` prints them. The
result is written as Parquet to ``--out`` when given, else its first rows
are shown. ``--set`` changes a parameter of the report, such as
``--set as_of=2024-06-30``. The Spark session comes from ``spark-submit`` or, when run
directly, a local one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from tillroll.jobs import couriers, ingredients, loyalty, orders, tables
from tillroll.plans import catalogue, cleaning, models, pricing, quality, ratings
from tillroll.plans import couriers as courier_plans
from tillroll.plans import ingredients as ingredient_plans
from tillroll.plans import loyalty as loyalty_plans
from tillroll.plans import orders as order_plans

_MODULES = (loyalty, orders, couriers, ingredients, tables)
_PLAN_MODULES = (loyalty_plans, order_plans, courier_plans, ingredient_plans, pricing, ratings, quality,
                 catalogue, cleaning, models)


def available_jobs() -> dict:
    """Every job function: public functions of the job modules defined there."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def describe(name: str, fn) -> str:
    """First line of the job's description, or of the report it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        for module in _PLAN_MODULES:
            plan = getattr(module, name, None)
            if callable(plan) and inspect.getdoc(plan):
                doc = inspect.getdoc(plan)
                break
    return (doc or "").split("\n\n")[0].replace("\n", " ")


def parameter(text: str) -> tuple[str, int | float | dt.date | str]:
    """``name=value`` with the value as a whole number, number, ISO date or
    text, whichever reads it first."""
    name, equals, value = text.partition("=")
    if not equals or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    for kind in (int, float, dt.date.fromisoformat):
        try:
            return name, kind(value)
        except ValueError:
            continue
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one tillroll job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here, where nothing may be yet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE",
                        help="change a parameter of the report; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(f"{name:32s} {describe(name, jobs[name])}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(jobs)[:5])}, ...; see --list) and a data folder")
    parameters = dict(args.set)
    if parameters and not any(p.kind is p.VAR_KEYWORD for p in inspect.signature(jobs[args.job]).parameters.values()):
        parser.error(f"{args.job} has no parameters")
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **parameters)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
