"""Run one job from the command line.

    spark-submit marketspark/__main__.py price_etl --data /data/market \\
        --store /warehouse/market --param day=2026-06-05 --output /reports/price_etl

or ``python -m marketspark ...`` with a local session. ``--param`` values
are passed to the job as keyword arguments (strings; the jobs parse dates
and times). Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketspark.plans import board, directory, forecast, insight, news, prices, refresh, review, ticks
from marketspark.streaming import ingest

MODULES = (ticks, directory, prices, news, forecast, board, review, insight, refresh, ingest)


def jobs() -> dict:
    """Every public (spark, data_dir, ...) job of the plan and stream modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="marketspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--store", help="root of the warehouse and online tables the job writes")
    parser.add_argument("--param", action="append", default=[], help="job keyword argument, name=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    fn = available[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    if args.store and "store" in inspect.signature(fn).parameters:
        kwargs["store"] = args.store
    for key in ("k", "n", "max_files_per_trigger", "fetch_limit", "cut", "bound_seconds", "gap_seconds", "least_days"):
        if key in kwargs:
            kwargs[key] = int(kwargs[key])
    spark = SparkSession.builder.appName(f"marketspark-{args.job}").getOrCreate()
    result = fn(spark, args.data, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
