"""Command-line runner: run one job on a folder of feed tables and write its
result as Parquet (or print a few rows).

    python -m paylens merchants_mart /data/payments --out /data/marts/merchants
    spark-submit paylens/cli.py full_refresh /data/payments
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    from paylens.plans import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="paylens", description="Run a payments analytics job.")
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("tables_dir", help="folder holding payment_feed, merchant_feed and feed_lines")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"paylens-{args.job}").getOrCreate()
    result = catalogue[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
