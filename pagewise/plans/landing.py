"""Jobs over the landing zone listing and the manifest of processed files.

A landed page is named spending_data_{start}_{end}_{YYYY-MM-DD}.json. The listing has one row per
file, so these jobs are small next to the record jobs, but they are still plain DataFrame plans:
nothing is collected to the driver except the one-row cursor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.names import (
    DATE_TEXT,
    base_name,
    end_offset,
    landing_date,
    name_field,
    normalize_scheme,
    start_offset,
)
from pagewise.plans.sql import all_null_sql
from pagewise.session import run_dir
from pagewise.sources.landing import all_fields_null, json_files
from pagewise.sources.tables import landed_records, landing_listing, manifest_entries
from pagewise.sources.versioned import MANIFEST_SCHEMA, VersionedTable
from pagewise.spec import PAGE_PREFIX, SPENDING


def is_page_name(path: Column | str = "path") -> Column:
    """True for paths whose base name starts with the page-file prefix."""
    return base_name(path).startswith(PAGE_PREFIX)


# --- high_water_mark --------------------------------------------------------------------------

def cursor_of(listing: DataFrame) -> DataFrame:
    """One row: the largest end offset named by page files, never below 0 (0 with none)."""
    ends = listing.where(is_page_name()).select(end_offset("path").alias("_end"))
    return ends.agg(F.greatest(F.coalesce(F.max("_end"), F.lit(0)), F.lit(0)).cast("bigint").alias("next_offset"))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract cursor of the landing zone (largest landed end offset, at least 0)."""
    return cursor_of(landing_listing(spark, data_dir))


_SQL_BASE = "regexp_extract(path, '[^/]*$')"


def _sql_field(i: int) -> str:
    return f"list_extract(string_split({_SQL_BASE}, '_'), {i + 1})"


def _sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


SQL_START = _sql_int(_sql_field(2))
SQL_END = _sql_int(f"split_part({_sql_field(3)}, '.', 1)")
SQL_DATE_TEXT = f"split_part({_sql_field(4)}, '.', 1)"
SQL_DATE = f"CASE WHEN regexp_full_match({SQL_DATE_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({SQL_DATE_TEXT} AS DATE) END"

HIGH_WATER_MARK_SQL = f"""SELECT CAST(greatest(coalesce(max({SQL_END}), 0), 0) AS BIGINT) AS next_offset
FROM landing_files WHERE starts_with({_SQL_BASE}, 'spending_data_')"""


# --- new_files / manifest ---------------------------------------------------------------------

def new_files_of(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed '.json' files whose path (scheme spelled one way) is not in the manifest."""
    seen = manifest.select(normalize_scheme("path").alias("_seen"))
    return (
        json_files(listing)
        .join(seen, normalize_scheme("path") == F.col("_seen"), "left_anti")
        .select("path", "size_bytes", "modified_at")
    )


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed '.json' files the manifest does not hold yet."""
    return new_files_of(landing_listing(spark, data_dir), manifest_entries(spark, data_dir))


def _sql_norm(col: str) -> str:
    return f"regexp_replace({col}, '^s3n?://', 's3a://')"


NEW_FILES_SQL = f"""SELECT path, size_bytes, modified_at FROM landing_files
WHERE ends_with(path, '.json') AND {_sql_norm('path')} NOT IN (SELECT {_sql_norm('path')} FROM manifest_entries)"""


def unreadable_paths(records: DataFrame) -> DataFrame:
    """Paths (as ``path``) of files holding an all-NULL record."""
    return records.where(all_fields_null()).select(F.col(SPENDING.file_column).alias("path")).distinct()


def manifest_after(manifest: DataFrame, new: DataFrame, records: DataFrame) -> DataFrame:
    """Old entries plus the readable new files, each path once (exact text)."""
    readable_new = new.select("path").join(unreadable_paths(records), "path", "left_anti")
    return manifest.select("path").unionByName(readable_new).distinct()


def merge_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest after a run, written as a new manifest version and read back."""
    manifest = manifest_entries(spark, data_dir)
    new = new_files_of(landing_listing(spark, data_dir), manifest)
    merged = manifest_after(manifest, new, landed_records(spark, data_dir))
    table = VersionedTable(spark, f"{run_dir(spark, 'merge_manifest')}/manifest", MANIFEST_SCHEMA)
    path = table.write(merged)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


MERGE_MANIFEST_SQL = f"""SELECT path FROM manifest_entries UNION
SELECT path FROM ({NEW_FILES_SQL}) WHERE path NOT IN (SELECT file_path FROM spending_records WHERE {all_null_sql()})"""


def manifest_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries that name no listed file, even after spelling the scheme one way."""
    listed = landing_listing(spark, data_dir).select(normalize_scheme("path").alias("_listed"))
    return manifest_entries(spark, data_dir).join(
        listed, normalize_scheme("path") == F.col("_listed"), "left_anti"
    )


MANIFEST_ORPHANS_SQL = f"""SELECT path FROM manifest_entries
WHERE {_sql_norm('path')} NOT IN (SELECT {_sql_norm('path')} FROM landing_files)"""


# --- list_landing_files / malformed_file_names ------------------------------------------------

def parsed_listing(listing: DataFrame) -> DataFrame:
    """Listing with start, end and landing date parsed from each name."""
    return listing.select(
        "path",
        start_offset("path").alias("start_offset"),
        end_offset("path").alias("end_offset"),
        landing_date("path").alias("landing_date"),
        "size_bytes",
        "modified_at",
    )


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed '.json' files with start, end and landing date parsed from the name."""
    return parsed_listing(json_files(landing_listing(spark, data_dir)))


LIST_LANDING_FILES_SQL = f"""SELECT path, {SQL_START} AS start_offset, {SQL_END} AS end_offset,
  {SQL_DATE} AS landing_date, size_bytes, modified_at
FROM landing_files WHERE ends_with({_SQL_BASE}, '.json')"""


def malformed_reason(path: str = "path") -> Column:
    """First reason the name misses the page-file template, NULL for a well-formed name."""
    base = base_name(path)
    fields = F.size(F.split(base, "_", -1))
    start, end = start_offset(path), end_offset(path)
    date_text = F.substring_index(name_field(path, 4), ".", 1)
    valid_date = date_text.rlike(DATE_TEXT) & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()
    return (
        F.when(~base.endswith(".json"), "not_json")
        .when(~base.startswith(PAGE_PREFIX), "bad_prefix")
        .when(fields < 4, "few_fields")
        .when(start.isNull() | end.isNull(), "bad_offset")
        .when((start < 0) | (end <= start), "bad_range")
        .when(fields < 5, "no_date")
        .when(~F.coalesce(valid_date, F.lit(False)), "bad_date")
    )


def malformed_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing entries whose names do not fit the page-file template, with the first reason."""
    return (
        landing_listing(spark, data_dir)
        .select("path", malformed_reason("path").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


MALFORMED_FILE_NAMES_SQL = f"""SELECT path, reason FROM (SELECT path, CASE
  WHEN NOT ends_with({_SQL_BASE}, '.json') THEN 'not_json'
  WHEN NOT starts_with({_SQL_BASE}, 'spending_data_') THEN 'bad_prefix'
  WHEN len(string_split({_SQL_BASE}, '_')) < 4 THEN 'few_fields'
  WHEN {SQL_START} IS NULL OR {SQL_END} IS NULL THEN 'bad_offset'
  WHEN {SQL_START} < 0 OR {SQL_END} <= {SQL_START} THEN 'bad_range'
  WHEN len(string_split({_SQL_BASE}, '_')) < 5 THEN 'no_date'
  WHEN {SQL_DATE} IS NULL THEN 'bad_date' END AS reason FROM landing_files) WHERE reason IS NOT NULL"""


# --- per-file checks --------------------------------------------------------------------------

def file_stats(records: DataFrame) -> DataFrame:
    """Per landed file: record count and whether it holds an all-NULL record."""
    return records.groupBy(F.col(SPENDING.file_column).alias("path")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(all_fields_null().cast("int")).alias("_bad"),
    )


def file_record_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed '.json' file: records expected from its name against records landed."""
    files = json_files(landing_listing(spark, data_dir)).join(
        file_stats(landed_records(spark, data_dir)), "path", "left"
    )
    expected = end_offset("path") - start_offset("path")
    actual = F.coalesce(F.col("records"), F.lit(0))
    status = (
        F.when(F.col("_bad") == 1, "unreadable")
        .when(expected.isNull(), "unparsed_name")
        .when((actual == 0) & (expected != 0), "empty")
        .when(actual == expected, "ok")
        .otherwise("mismatch")
    )
    return files.select("path", expected.alias("expected_records"), actual.alias("actual_records"), status.alias("status"))


FILE_RECORD_COUNT_CHECK_SQL = f"""WITH s AS (SELECT file_path, count(*) AS n, max(CASE WHEN {all_null_sql()} THEN 1 ELSE 0 END) AS bad
  FROM spending_records GROUP BY file_path),
f AS (SELECT l.path, {SQL_END} - {SQL_START} AS expected_records, coalesce(s.n, 0) AS actual_records, s.bad
  FROM landing_files l LEFT JOIN s ON s.file_path = l.path WHERE ends_with(l.path, '.json'))
SELECT path, expected_records, actual_records, CASE WHEN bad = 1 THEN 'unreadable'
  WHEN expected_records IS NULL THEN 'unparsed_name' WHEN actual_records = 0 AND expected_records <> 0 THEN 'empty'
  WHEN actual_records = expected_records THEN 'ok' ELSE 'mismatch' END AS status FROM f"""


def utc_day(ts: str = "modified_at") -> Column:
    """Calendar date of an instant in UTC, computed from epoch time (no time-zone rules involved)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def landing_day() -> Column:
    """Date in the file name, else the UTC date of the file's modification time."""
    return F.coalesce(landing_date("path"), utc_day())


def landing_by_day_of(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Files, empty files and records per landing day for a listing and its landed records."""
    per_file = records.groupBy(F.col(SPENDING.file_column).alias("path")).agg(F.count(F.lit(1)).alias("_n"))
    files = json_files(listing).join(per_file, "path", "left")
    return files.groupBy(landing_day().alias("landing_day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes") == 0, F.lit(1))).alias("empty_files"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
    )


def landing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: files landed, empty files and records landed."""
    return landing_by_day_of(landing_listing(spark, data_dir), landed_records(spark, data_dir))


LANDING_BY_DAY_SQL = f"""WITH s AS (SELECT file_path, count(*) AS n FROM spending_records GROUP BY file_path)
SELECT coalesce({SQL_DATE}, CAST(timezone('UTC', modified_at) AS DATE)) AS landing_day, count(*) AS files,
  count(CASE WHEN size_bytes = 0 THEN 1 END) AS empty_files, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS records
FROM landing_files l LEFT JOIN s ON s.file_path = l.path WHERE ends_with(l.path, '.json') GROUP BY 1"""
