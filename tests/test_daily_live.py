"""A scheduled day against a live landing zone built by the extract itself."""

from __future__ import annotations

import datetime as dt

from pagewise.plans.extract import table_fetcher
from pagewise.plans.ingest import run_daily
from pagewise.session import run_dir
from pagewise.sources.landing import list_files


def test_run_daily_from_empty_zone_then_again(spark, sf0001):
    work = run_dir(spark, "test-live")
    landing, tables = f"{work}/landing", f"{work}/tables"
    day = dt.date(2026, 3, 1)
    first = run_daily(spark, table_fetcher(sf0001), landing, tables, day, page_size=50)
    remote = spark.read.parquet(f"{sf0001}/source_records.parquet").count()
    assert len(list_files(spark, landing).collect()) == -(-remote // 50)
    assert first.new_files == len(list_files(spark, landing).collect())
    second = run_daily(spark, table_fetcher(sf0001), landing, tables, day, page_size=50)
    assert second.new_files == 0 and second.table_path == first.table_path
