"""Run one job and store its result.

    python -m shelfline listings.reject_summary /data/raw /data/out/reject_summary
    python -m shelfline actions.user_num_sum_count /data/raw /data/out/user_totals --format csv

JOB is ``<module>.<function>`` from :mod:`shelfline.plans` (``listings``,
``actions``, ``feeds``, ``text``, ``homes``, ``streams``); DATA_DIR holds one
Parquet dataset per raw table; the result is written to OUT.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from shelfline import config

MODULES = ("listings", "actions", "feeds", "text", "homes", "streams")


def resolve(job: str):
    """The job function named ``<module>.<function>``."""
    module, _, name = job.partition(".")
    if module not in MODULES or not name or name.startswith("_"):
        raise SystemExit(f"unknown job {job!r}; use <module>.<function> with module in {', '.join(MODULES)}")
    fn = getattr(importlib.import_module(f"shelfline.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"unknown job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, run the job, write its result."""
    p = argparse.ArgumentParser(prog="python -m shelfline", description=__doc__.split("\n\n")[0])
    p.add_argument("job")
    p.add_argument("data_dir")
    p.add_argument("out")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    # Existing output is never replaced: write to a new folder, or append.
    p.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"])
    p.add_argument("--shuffle-partitions", type=int, default=None)
    args = p.parse_args(argv)
    fn = resolve(args.job)
    spark = config.apply(SparkSession.builder.appName(f"shelfline {args.job}"), args.shuffle_partitions).getOrCreate()
    fn(spark, args.data_dir).write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
