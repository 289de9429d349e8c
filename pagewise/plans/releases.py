"""Loads beyond the daily run: the first one, the next yearly release, and runs that keep a JSON manifest."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.json_record import parse_record
from pagewise.operators.keep_best import keep_best
from pagewise.operators.reshape import normalize
from pagewise.plans.extract import DEFAULT_RUN_DATE, land_records, paged_read_waves, table_fetcher
from pagewise.plans.ingest import ingest_new_files, manifest_store, processed_store, upsert_keep_best
from pagewise.plans.landing import cursor_of
from pagewise.plans.source import SOURCE_ROWS_SQL
from pagewise.plans.sql import all_null_sql, keep_best_sql, normalize_sql
from pagewise.session import run_dir
from pagewise.sources.json_manifest import JsonManifest
from pagewise.sources.landing import json_files, list_files
from pagewise.sources.versioned import VersionedTable, write_quarantine
from pagewise.spec import SPENDING, DatasetSpec


# --- initial_load -----------------------------------------------------------------------------

def first_load(
    spark: SparkSession,
    fetcher: dict,
    landing_root: str,
    table: VersionedTable,
    manifest: VersionedTable,
    work: str,
    run_date: dt.date,
    page_size: int = 1000,
) -> DataFrame:
    """Extract the whole remote dataset, land it, and create the processed table and then the manifest.

    A record that is no JSON object or has none of the expected fields is quarantined with its offset; the rest of its
    page still loads. A table that exists is returned as it is. A run that failed after landing pages goes
    on behind them, but builds the table from all records.
    """
    if table.exists() and manifest.exists():
        return table.read()
    records = paged_read_waves(spark, fetcher, 0, page_size, f"{work}/pages", past_gaps=True)
    listing = list_files(spark, landing_root)
    cursor = int(cursor_of(listing).first()[0])
    land_records(spark, records, listing, cursor, page_size, run_date, landing_root, f"{work}/bodies")
    records.withColumn("parsed", parse_record(SPENDING.wide_fields)("record")).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    filled = F.coalesce(*[f"parsed.{c}" for c in SPENDING.wide_fields]).isNotNull()
    write_quarantine(parsed.where(~filled).select("row_offset", "record"), work, "invalid_records")
    good = parsed.where(filled).select(*[f"parsed.{c}" for c in SPENDING.wide_fields])
    if not table.exists():
        table.write(keep_best(normalize(good)))
    manifest.write(json_files(list_files(spark, landing_root)).select("path"))
    return table.read()


def initial_load(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The processed table of a first run that starts with no landed files, no manifest and no table."""
    work = run_dir(spark, "initial_load")
    return first_load(
        spark, table_fetcher(data_dir), f"{work}/landing", processed_store(spark, work), manifest_store(spark, work), work, run_date
    )


INITIAL_LOAD_SQL = keep_best_sql(normalize_sql(f"(SELECT * FROM {SOURCE_ROWS_SQL} WHERE NOT ({all_null_sql()}))"))


# --- next_release_merge -----------------------------------------------------------------------

def release_spec(fields: list[str], spec: DatasetSpec = SPENDING) -> DatasetSpec:
    """``spec`` with the periods that the field names of a release show.

    Fields named like a metric with a four-digit suffix count; names of identifiers never do. Identifiers that the release
    names differently, such as growth rates over other years, are not read.
    """
    metric = re.compile(f"(?:{'|'.join(map(re.escape, spec.metrics))})_([0-9]{{4}})")
    periods = {m[1] for f in fields if f not in spec.identifiers and (m := metric.fullmatch(f))}
    return replace(spec, periods=tuple(sorted(periods)))


def release_rows(release: DataFrame, same_rates: bool = False, spec: DatasetSpec = SPENDING) -> DataFrame:
    """The wide text records of a release as typed long rows, one per year that its field names show.

    Growth rates describe the years of their release, so they are NULL unless ``same_rates``.
    """
    found = release_spec(release.columns, spec)
    wanted = set(found.wide_fields)
    if not same_rates:
        wanted -= {c for c in spec.identifiers if spec.types[c] == "float"}
    missing = {c: F.lit(None).cast("string") for c in found.wide_fields if c not in wanted or c not in release.columns}
    return normalize(release.withColumns(missing) if missing else release, found)


def merge_release(table: VersionedTable, release: DataFrame) -> DataFrame:
    """Merge a release into the table by keep-best, as a new version; years that only the table has stay."""
    upsert_keep_best(table, release_rows(release))
    return table.read()


# --- json_manifest_ingest ---------------------------------------------------------------------

def ingest_with_json_manifest(
    spark: SparkSession, listing: DataFrame, records: DataFrame, table: VersionedTable, manifest: JsonManifest, work: str
) -> DataFrame:
    """Ingest the listed files that a JSON manifest lacks; one row per new file: path, records and processed.

    Unreadable files are quarantined, stay out of the manifest, and are reported again by the next run.
    """
    result = ingest_new_files(spark, listing, records, table, manifest, work)
    if result.report_path is None:
        return spark.createDataFrame([], "path string, records bigint, processed boolean")
    report = spark.read.parquet(result.report_path)
    counts = records.groupBy(F.col(SPENDING.file_column).alias("_path")).agg(F.count(F.lit(1)).alias("records"))
    return report.join(counts, F.col("path") == F.col("_path"), "left").select(
        "path", F.coalesce("records", F.lit(0)).alias("records"), (~F.col("unreadable")).alias("processed")
    )
