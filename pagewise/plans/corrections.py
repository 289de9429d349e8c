"""Jobs that take figures back: withdrawn files, and corrections that the remote dataset has made.

The normal ingest only ever raises a figure. These jobs replace whole keys of the table instead, as a new version,
and see to it in the manifest that later ingests don't bring the old figures back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators.keep_best import keep_best
from pagewise.operators.reshape import normalize
from pagewise.plans.ingest import manifest_store, processed_store, upsert_keep_best
from pagewise.plans.merge import normalized_batch
from pagewise.plans.records import READ_LANDED_RECORDS_SQL, readable_listed_records
from pagewise.plans.source import SOURCE_ROWS_SQL, parse_source_records
from pagewise.plans.sql import keep_best_sql, merged_sql, normalize_sql, readable_records_sql
from pagewise.session import run_dir, stored
from pagewise.sources.landing import readable_records
from pagewise.sources.tables import landed_records, landing_listing
from pagewise.sources.versioned import VersionedTable
from pagewise.spec import SPENDING


def of_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose key is among ``keys``, or with ``left_anti`` the others. NULL equals NULL."""
    wanted = keys.select(*[F.col(k).alias(f"_k_{k}") for k in SPENDING.key])
    return rows.join(wanted, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in SPENDING.key], how)


def replace_keys(table: VersionedTable, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """The table as a new version in which ``rows`` stand for all ``keys``; other keys keep their rows."""
    cols = SPENDING.long_columns
    table.write(of_keys(table.read(), keys, "left_anti").select(*cols).unionByName(rows.select(*cols)))
    return table.read()


def list_in_manifest(manifest: VersionedTable, paths: DataFrame) -> None:
    """Add ``paths`` (path) to the manifest, so that no ingest takes these files for new ones."""
    manifest.write(manifest.read().unionByName(paths.select("path")).distinct())


# --- withdraw_files ---------------------------------------------------------------------------

def withdraw(table: VersionedTable, manifest: VersionedTable, records: DataFrame, paths: DataFrame) -> DataFrame:
    """Take the landed files ``paths`` (path) out of the table, which has one row per key.

    The table doesn't say which file a row came from. So each key that the withdrawn files have is decided anew from the
    readable files that remain, and disappears if none of them has it. The files are listed in the manifest first: if the
    run fails after that, a second one completes it. Without any paths nothing is written.
    """
    paths = stored(paths.select("path").distinct(), "withdrawn-files")
    if paths.isEmpty():
        return table.read()
    list_in_manifest(manifest, paths)
    files = paths.withColumnRenamed("path", SPENDING.file_column)
    keys = stored(normalize(records.join(files, SPENDING.file_column, "left_semi")).select(*SPENDING.key).distinct(), "withdrawn-keys")
    remaining = normalize(readable_records(records.join(files, SPENDING.file_column, "left_anti")))
    return replace_keys(table, keys, keep_best(of_keys(remaining, keys)))


def latest_files(records: DataFrame, listing: DataFrame, span: dt.timedelta) -> DataFrame:
    """(path) of the readable listed files written less than ``span`` before the latest of them."""
    kept, _ = readable_listed_records(records, listing)
    present = kept.select(F.col(SPENDING.file_column).alias("path")).distinct()
    files = stored(listing.join(present, "path", "left_semi").select("path", "modified_at"), "readable-files")
    latest = files.agg(F.max("modified_at")).first()[0]
    return files.where(F.col("modified_at") > F.lit(latest) - F.lit(span)).select("path").distinct()


def merged_stores(spark: SparkSession, data_dir: str, job: str) -> tuple[VersionedTable, VersionedTable]:
    """The processed table with all readable landed records merged in, and the manifest, under a new run folder."""
    work, given = run_dir(spark, job), data_dir.rstrip("/")
    table = processed_store(spark, work, f"{given}/processed_spending.parquet")
    upsert_keep_best(table, normalized_batch(landed_records(spark, data_dir)))
    return table, manifest_store(spark, work, f"{given}/manifest_entries.parquet")


def withdraw_files(spark: SparkSession, data_dir: str, span: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """The merged table without the figures of the files landed in the last ``span``."""
    table, manifest = merged_stores(spark, data_dir, "withdraw_files")
    records = landed_records(spark, data_dir)
    return withdraw(table, manifest, records, latest_files(records, landing_listing(spark, data_dir), span))


# --- apply_source_corrections -----------------------------------------------------------------

def correct_from_source(table: VersionedTable, manifest: VersionedTable, source: DataFrame, landed: DataFrame) -> DataFrame:
    """Give every key that ``source`` (one typed row per key) has the source's row, also where its figures are lower.

    Keys that only the table has stay, as a record can be cut off or gone at the source. Afterwards the files ``landed``
    (path) are listed in the manifest, since they may hold older and higher figures.
    """
    source = stored(source, "source-figures")
    corrected = replace_keys(table, source, source)
    list_in_manifest(manifest, landed)
    return corrected


def apply_source_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table brought in line with the remote dataset; invalid remote records are quarantined."""
    table, manifest = merged_stores(spark, data_dir, "apply_source_corrections")
    source = keep_best(normalize(parse_source_records(spark, data_dir)))
    landed = readable_records(landed_records(spark, data_dir)).select(F.col(SPENDING.file_column).alias("path")).distinct()
    return correct_from_source(table, manifest, source, landed)


# --- reference SQL ----------------------------------------------------------------------------

_COLS = ", ".join(SPENDING.long_columns)
_SAME_KEY = " AND ".join(f"r.{k} IS NOT DISTINCT FROM k.{k}" for k in SPENDING.key)
_WITHDRAWN = "(SELECT * FROM spending_records WHERE file_path IN (SELECT path FROM withdrawn))"
_REMAINING = f"(SELECT * FROM {readable_records_sql()} WHERE file_path NOT IN (SELECT path FROM withdrawn))"

WITHDRAW_FILES_SQL = f"""WITH files AS (SELECT path, modified_at FROM landing_files
  WHERE path IN (SELECT file_path FROM ({READ_LANDED_RECORDS_SQL}))),
withdrawn AS (SELECT path FROM files WHERE modified_at > (SELECT max(modified_at) FROM files) - INTERVAL 30 DAY),
keys AS (SELECT DISTINCT {', '.join(SPENDING.key)} FROM ({normalize_sql(_WITHDRAWN)}))
SELECT {_COLS} FROM ({merged_sql()}) r ANTI JOIN keys k ON {_SAME_KEY}
UNION ALL
SELECT {_COLS} FROM ({keep_best_sql(normalize_sql(_REMAINING))}) r SEMI JOIN keys k ON {_SAME_KEY}"""

APPLY_SOURCE_CORRECTIONS_SQL = f"""WITH source AS ({keep_best_sql(normalize_sql(SOURCE_ROWS_SQL))})
SELECT {_COLS} FROM ({merged_sql()}) r ANTI JOIN source k ON {_SAME_KEY}
UNION ALL SELECT {_COLS} FROM source"""
