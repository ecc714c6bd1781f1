"""Command line: run one job over a folder of tables.

    python -m sensorflow dashboard.dashboard_kpis /data/tables --show 20
    python -m sensorflow layers.gold_from_raw /data/tables --output /data/out/gold

The job is ``<module>.<function>`` from ``sensorflow.plans``.  Without
``--output`` the first rows are printed; with it the result is written as
Parquet (overwriting that folder).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorflow", description="Run one sensorflow job.")
    parser.add_argument("job", help="<module>.<function> in sensorflow.plans, e.g. layers.gold_from_raw")
    parser.add_argument("folder", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"sensorflow.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"sensorflow {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
