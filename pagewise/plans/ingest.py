"""Ingest jobs: merge landed records into the versioned processed table and commit the manifest.

Order of writes in an incremental run: quarantine of unreadable files, then the merged table as a
new version, then the manifest as a new version. A failure after the table write leaves the old
manifest current; the rerun picks the same files again and, because keep-best is a total order,
merging them a second time changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators.keep_best import keep_best
from pagewise.operators.reshape import normalize
from pagewise.plans.extract import DEFAULT_RUN_DATE, resumable_extract_into, table_fetcher
from pagewise.plans.landing import new_files_of, unreadable_paths
from pagewise.plans.merge import merge_keep_best, merged_spending, normalized_batch
from pagewise.plans.records import readable_listed_records
from pagewise.plans.sql import keep_best_sql, merged_sql, normalize_sql
from pagewise.session import run_dir, stored
from pagewise.sources.landing import json_files, list_files, read_landed_pages
from pagewise.sources.tables import landed_records, landing_listing, processed_table
from pagewise.sources.versioned import MANIFEST_SCHEMA, VersionedTable, write_quarantine
from pagewise.spec import SPENDING, DatasetSpec


@dataclass
class IngestResult:
    """Outcome of an ingest: the current table and what the run did."""

    table: DataFrame
    table_path: str | None
    new_files: int
    readable_files: int
    report_path: str | None


def processed_store(spark: SparkSession, root: str, seed: str | None = None) -> VersionedTable:
    """The versioned processed table under ``root`` (optionally starting from an existing table)."""
    return VersionedTable(spark, f"{root}/processed", SPENDING.long_schema, seed)


def manifest_store(spark: SparkSession, root: str, seed: str | None = None) -> VersionedTable:
    """The versioned manifest of processed files under ``root``."""
    return VersionedTable(spark, f"{root}/manifest", MANIFEST_SCHEMA, seed)


# Largest number of distinct batch keys that the merge broadcasts (about 100 bytes each).
BROADCAST_KEYS_LIMIT = 2_000_000


def touched_keys_merge(current: DataFrame, batch: DataFrame, keys: DataFrame, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Merge when ``current`` already holds one row per key and ``keys`` (the batch's keys) is small.

    Rows of untouched keys stream through a broadcast anti join without being shuffled; only the
    touched rows and the batch go through keep-best.
    """
    cols = spec.long_columns
    probe = keys.select(*[F.col(k).alias(f"_k_{k}") for k in spec.key])
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in spec.key]
    untouched = current.join(F.broadcast(probe), on, "left_anti").select(*cols)
    touched = current.join(F.broadcast(probe), on, "left_semi").select(*cols)
    return untouched.unionByName(keep_best(touched.unionByName(batch.select(*cols)), spec=spec))


def upsert_keep_best(
    table: VersionedTable,
    batch: DataFrame,
    spec: DatasetSpec = SPENDING,
    broadcast_keys_limit: int = BROADCAST_KEYS_LIMIT,
) -> str:
    """Merge a normalized batch into the table by keep-best and write the result as a new version.

    An absent table is created. The merge reads the current version and writes the next one, so
    it never overwrites what it reads and never falls back to a plain append. When the current
    version was written by a merge (so it has one row per key) and the batch touches at most
    ``broadcast_keys_limit`` keys, only the touched keys are reshuffled; otherwise (a legacy seed
    table that may hold duplicates, or a very large batch) the whole union goes through keep-best.
    """
    if table.merged():
        keys = batch.select(*spec.key).distinct()
        if keys.count() <= broadcast_keys_limit:
            return table.write(touched_keys_merge(table.read(), batch, keys, spec))
    return table.write(merge_keep_best(table.read(), batch, spec))


def ingest_new_files(
    spark: SparkSession,
    listing: DataFrame,
    records: DataFrame,
    table: VersionedTable,
    manifest: VersionedTable,
    work: str,
) -> IngestResult:
    """Process the listed '.json' files that the manifest does not hold yet.

    ``records`` are landed records read with the fixed all-text schema (file path plus fields).
    Unreadable new files are quarantined and stay unprocessed; with no new files nothing is
    written at all.
    """
    old = manifest.read()
    new = new_files_of(listing, old)
    if new.limit(1).count() == 0:
        return IngestResult(table.read(), table.current_path(), 0, 0, None)
    new = stored(new, "new-files")
    new_paths = new.select(F.col("path").alias(SPENDING.file_column))
    bad = unreadable_paths(records.join(new_paths, SPENDING.file_column, "left_semi"))
    report = new.join(bad.withColumn("unreadable", F.lit(True)), "path", "left").select(
        "path", "size_bytes", "modified_at", F.coalesce("unreadable", F.lit(False)).alias("unreadable")
    )
    report_path = f"{work}/new_files"
    report.write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    counts = report.agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("unreadable"), F.lit(1))).alias("ok")
    ).first()
    write_quarantine(report.where("unreadable").select("path"), work, "unreadable_files")
    if counts.ok == 0:
        return IngestResult(table.read(), table.current_path(), counts.n, 0, report_path)
    readable_new = spark.read.parquet(report_path).where(~F.col("unreadable")).select("path")
    batch_records = records.join(
        readable_new.select(F.col("path").alias(SPENDING.file_column)), SPENDING.file_column, "left_semi"
    )
    staged = f"{work}/batch"
    normalize(batch_records).write.mode("errorifexists").parquet(staged)
    table_path = upsert_keep_best(table, spark.read.schema(SPENDING.long_schema).parquet(staged))
    manifest.write(old.select("path").unionByName(readable_new).distinct())
    return IngestResult(
        spark.read.schema(SPENDING.long_schema).parquet(table_path), table_path, counts.n, counts.ok, report_path
    )


# --- jobs over a data folder ------------------------------------------------------------------

def _seed(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def keep_best_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable landed records merged into the processed table, written as a new version."""
    table = processed_store(spark, run_dir(spark, "keep_best_upsert"), _seed(data_dir, "processed_spending"))
    path = upsert_keep_best(table, normalized_batch(landed_records(spark, data_dir)))
    return spark.read.schema(SPENDING.long_schema).parquet(path)


KEEP_BEST_UPSERT_SQL = merged_sql()


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process only the landed files not in the manifest; the resulting processed table."""
    work = run_dir(spark, "incremental_ingest")
    result = ingest_new_files(
        spark,
        landing_listing(spark, data_dir),
        landed_records(spark, data_dir),
        processed_store(spark, work, _seed(data_dir, "processed_spending")),
        manifest_store(spark, work, _seed(data_dir, "manifest_entries")),
        work,
    )
    return result.table


def _new_readable_sql() -> str:
    from pagewise.plans.landing import NEW_FILES_SQL
    from pagewise.plans.sql import all_null_sql

    return (
        f"(SELECT * FROM spending_records WHERE file_path IN (SELECT path FROM ({NEW_FILES_SQL})) "
        f"AND file_path NOT IN (SELECT file_path FROM spending_records WHERE {all_null_sql()}))"
    )


INCREMENTAL_INGEST_SQL = keep_best_sql(
    f"SELECT {', '.join(SPENDING.long_columns)} FROM processed_spending UNION ALL " + normalize_sql(_new_readable_sql())
)


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed table from every readable listed '.json' file; writes a manifest too."""
    work = run_dir(spark, "full_reload")
    listing = landing_listing(spark, data_dir)
    kept, bad = readable_listed_records(landed_records(spark, data_dir), listing)
    write_quarantine(bad.withColumnRenamed(SPENDING.file_column, "path"), work, "unreadable_files")
    table = processed_store(spark, work)
    path = table.write(keep_best(normalize(kept)))
    loaded = json_files(listing).select("path").join(
        bad.withColumnRenamed(SPENDING.file_column, "path"), "path", "left_anti"
    )
    manifest_store(spark, work).write(loaded)
    return spark.read.schema(SPENDING.long_schema).parquet(path)


def _full_reload_sql() -> str:
    from pagewise.plans.records import READ_LANDED_RECORDS_SQL

    return keep_best_sql(normalize_sql(f"({READ_LANDED_RECORDS_SQL})"))


FULL_RELOAD_SQL = _full_reload_sql()


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append normalized landed records to the processed table without deduplication.

    The new version refers to the existing files and adds the batch as new ones; no existing row is rewritten.
    """
    table = processed_store(spark, run_dir(spark, "append_batch"), _seed(data_dir, "processed_spending"))
    table.append(normalize(landed_records(spark, data_dir)))
    return table.read()


def table_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per key of ``after``: added, unchanged or changed against ``before``, with both spendings."""
    cols = SPENDING.long_columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_present"))
    on = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in SPENDING.key]
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    status = F.when(F.col("_present").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return after.join(b, on, "left").select(
        *SPENDING.key,
        status.alias("status"),
        F.col("_b_total_spending").alias("before_spending"),
        F.col("total_spending").alias("after_spending"),
    )


def processed_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the merged table: added, changed or unchanged against the deduplicated old table."""
    return table_diff(keep_best(processed_table(spark, data_dir)), merged_spending(spark, data_dir))


def daily_run(
    spark: SparkSession,
    fetcher: dict,
    listing: DataFrame,
    records: DataFrame,
    landing_root: str,
    table: VersionedTable,
    manifest: VersionedTable,
    work: str,
    run_date: dt.date,
    page_size: int = 1000,
) -> IngestResult:
    """One scheduled day: land every record past the cursor, then ingest all new landed files.

    ``listing`` and ``records`` describe files landed elsewhere before; pages landed under
    ``landing_root`` are listed and read here, so the cursor and the ingest both see them.
    """
    before = listing.unionByName(list_files(spark, landing_root))
    resumable_extract_into(spark, fetcher, before, landing_root, f"{work}/extract", run_date, page_size)
    landed_here = json_files(list_files(spark, landing_root))
    all_listing = listing.unionByName(landed_here)
    unseen = new_files_of(landed_here, manifest.read())
    new_paths = [r.path for r in unseen.select("path").collect()]  # one row per new page file
    all_records = records
    if new_paths:
        all_records = records.unionByName(read_landed_pages(spark, new_paths))
    return ingest_new_files(spark, all_listing, all_records, table, manifest, f"{work}/ingest")


def daily_spending_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract past the cursor into a new landing folder, then ingest every new landed file."""
    work = run_dir(spark, "daily_spending_run")
    result = daily_run(
        spark,
        table_fetcher(data_dir),
        landing_listing(spark, data_dir),
        landed_records(spark, data_dir),
        f"{work}/landing",
        processed_store(spark, work, _seed(data_dir, "processed_spending")),
        manifest_store(spark, work, _seed(data_dir, "manifest_entries")),
        work,
        run_date,
    )
    return result.table


def no_records(spark: SparkSession, spec: DatasetSpec = SPENDING) -> DataFrame:
    """An empty DataFrame of landed records (file path plus the all-text fields)."""
    schema = f"{spec.file_column} string, " + ", ".join(f"`{c}` string" for c in spec.wide_fields)
    return spark.createDataFrame([], schema)


def run_daily(
    spark: SparkSession,
    fetcher: dict,
    landing_root: str,
    table_root: str,
    run_date: dt.date,
    page_size: int = 1000,
) -> IngestResult:
    """One scheduled day against a live landing zone and table root.

    Lands every remote record past the cursor under ``landing_root``, then merges every landed
    file that the manifest under ``table_root`` does not hold yet (earlier leftovers included) and
    commits the manifest. Running it again the same day changes nothing.
    """
    empty_listing = spark.createDataFrame([], "path string, size_bytes bigint, modified_at timestamp")
    work = f"{table_root.rstrip('/')}/runs/{run_date.isoformat()}-{run_dir(spark, 'daily').rsplit('-', 1)[-1]}"
    return daily_run(
        spark,
        fetcher,
        empty_listing,
        no_records(spark),
        landing_root,
        processed_store(spark, table_root),
        manifest_store(spark, table_root),
        work,
        run_date,
        page_size,
    )


def _daily_run_sql(page_size: int = 1000) -> str:
    from pagewise.plans.landing import HIGH_WATER_MARK_SQL

    fields = ", ".join(
        f"CASE WHEN json_valid(record) THEN json_extract_string(record, '$.{c}') END AS \"{c}\""
        for c in SPENDING.wide_fields
    )
    pages = f"""(SELECT {fields} FROM (
  SELECT s.row_offset, s.record, (s.row_offset - c.next_offset) // {page_size} AS pg
  FROM source_records s, ({HIGH_WATER_MARK_SQL}) c WHERE s.row_offset >= c.next_offset) n
WHERE pg NOT IN (SELECT (s.row_offset - c.next_offset) // {page_size} FROM source_records s, ({HIGH_WATER_MARK_SQL}) c
  WHERE s.row_offset >= c.next_offset AND NOT coalesce(CASE WHEN json_valid(s.record) THEN json_type(s.record) = 'OBJECT' END, false)))"""
    return keep_best_sql(
        f"SELECT {', '.join(SPENDING.long_columns)} FROM processed_spending UNION ALL "
        + normalize_sql(_new_readable_sql())
        + " UNION ALL "
        + normalize_sql(pages)
    )


DAILY_SPENDING_RUN_SQL = _daily_run_sql()


def _table_diff_sql() -> str:
    cols = SPENDING.long_columns
    before = keep_best_sql("SELECT * FROM processed_spending")
    same = " AND ".join(
        f"(a.{c} IS NOT DISTINCT FROM b.{c} OR (isnan(a.{c}) AND isnan(b.{c})))"
        if SPENDING.long_schema[c].dataType.simpleString() == "float"
        else f"a.{c} IS NOT DISTINCT FROM b.{c}"
        for c in cols
    )
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in SPENDING.key)
    return f"""WITH a AS ({merged_sql()}), b AS ({before})
SELECT a.brand_name, a.generic_name, a.manufacturer_name, a.year,
  CASE WHEN b.year IS NULL THEN 'added' WHEN {same} THEN 'unchanged' ELSE 'changed' END AS status,
  b.total_spending AS before_spending, a.total_spending AS after_spending
FROM a LEFT JOIN b ON {on}"""


PROCESSED_TABLE_DIFF_SQL = _table_diff_sql()
