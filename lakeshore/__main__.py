"""Run one job from the command line.

    python -m lakeshore JOB TABLES_DIR [--out PATH] [--show N]

JOB is the name of a job function in ``lakeshore.plans`` (or of a running
aggregate in ``lakeshore.streaming.events``), for example
``orders_batch_refresh`` or ``employee_scd2``.  The result is shown, or written
as Parquet to ``--out``.  Set ``spark.checkpoint.dir`` (for example with
``spark-submit --conf``) to the shared folder the jobs write their tables to.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from lakeshore.session import configure

MODULES = ("orders", "clickstream", "employees", "users", "retail", "bank", "governance", "catalog",
           "maintenance")


def find_job(name: str):
    candidates = [f"lakeshore.plans.{m}" for m in MODULES] + ["lakeshore.streaming.events"]
    for module_name in candidates:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeshore", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = configure(SparkSession.builder.appName(f"lakeshore {args.job}").getOrCreate())
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
