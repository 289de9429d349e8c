"""Run one job over a data folder: python -m pagewise JOB DATA_DIR [--out PATH] [--show N]."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pagewise.plans import coverage, extract, graph, history, ingest, landing, models, quality, records, releases, reports, source, trends
from pagewise.streaming import counts, extract as stream_extract, ingest as stream_ingest

MODULES = (
    reports, records, quality, landing, coverage, ingest, extract, source, graph, models, history, releases, trends,
    stream_ingest, counts, stream_extract,
)


def find_job(name: str):
    """The job function called ``name`` (taking a session and a data folder)."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pagewise", description=__doc__)
    parser.add_argument("job", help="job name, for example spending_by_year or incremental_ingest")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"pagewise {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
