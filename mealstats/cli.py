"""Run one report from the command line and write its result as Parquet.

    python -m mealstats.cli REPORT TABLES_DIR OUTPUT_DIR
    python -m mealstats.cli --list

REPORT is the name of a job function in `mealstats.jobs` (for example `promo_points_total`,
`runner_delivery_summary` or `stream_customer_spend`). TABLES_DIR holds one `<table>.parquet`
file or folder per table. The result is written to OUTPUT_DIR, replacing what was there. A
streaming job keeps its checkpoint and stored result in `--work-dir`, so running it again with
the same folder resumes where the last run stopped. A loading job adds to the table in OUTPUT_DIR,
and a whole-script run writes its result sets there. `--set NAME=VALUE` sets a report's parameter,
such as `--set as_of=2021-02-28` or `--set bonus_name=ramen`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mealstats.jobs import (
    approx,
    customers,
    delivery,
    loading,
    loyalty,
    points,
    quality,
    reports,
    sales,
    streams,
)

JOB_MODULES = (loyalty, customers, sales, delivery, quality, approx, loading, points, reports, streams)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job function taking (spark, tables_dir, ...) and returning a DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns in (
                DataFrame,
                "DataFrame",
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one restaurant report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--work-dir", help="checkpoint and state folder of a streaming job")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options",
                        help="a parameter of the report; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(name)
        return 0
    if not (args.report and args.tables_dir and args.output_dir):
        parser.error("REPORT, TABLES_DIR and OUTPUT_DIR are required")
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see --list")
    spark = SparkSession.builder.appName(f"mealstats {args.report}").getOrCreate()
    fn = available[args.report]
    takes = inspect.signature(fn).parameters
    kwargs = {}
    for name, _, value in (option.partition("=") for option in args.options):
        kwargs[name] = int(value) if value.lstrip("-").isdigit() else value
    if args.work_dir and "work_dir" in takes:
        kwargs["work_dir"] = args.work_dir
    for target in ("table_dir", "output_dir", "quarantine_dir"):
        if target in takes:  # the job writes there itself
            fn(spark, args.tables_dir, **kwargs, **{target: args.output_dir})
            return 0
    fn(spark, args.tables_dir, **kwargs).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
