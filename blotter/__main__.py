"""Run one job from the command line.

    spark-submit --py-files blotter.zip -m blotter JOB DATA_DIR [--out PATH] [--format parquet|csv] [--strategy NAME]
    python -m blotter peak_months /data/register --out /data/reports/peak_months --format csv

Without ``--out`` the result is printed (every row, full cell text).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blotter import jobs
from blotter.operators.joins import STRATEGIES
from blotter.sources.sinks import write_table


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description="Run one incident-register job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the tables as Parquet")
    parser.add_argument("--out", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--strategy", choices=STRATEGIES, help="join strategy, for jobs that accept one")
    args = parser.parse_args(argv)
    options = {"strategy": args.strategy} if args.strategy else {}
    if options and "strategy" not in inspect.signature(getattr(jobs, args.job)).parameters:
        parser.error(f"{args.job} takes no join strategy")
    spark = SparkSession.builder.appName(f"blotter-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **options)
    if args.out:
        write_table(result, args.out, args.format)
    else:
        result.show(n=2 ** 31 - 1, truncate=False)


if __name__ == "__main__":
    main()
