"""Streaming ingest and keep-best over landed records, with state kept by source file.

The rows of a landed file may arrive in several micro-batches, and the row that shows it was cut off may be
the last. So rows are kept with their file, and a file counts as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.functions.names import normalize_scheme
from pagewise.operators.reshape import normalize
from pagewise.plans.ingest import manifest_store, processed_store
from pagewise.plans.merge import merge_keep_best
from pagewise.session import run_dir, stored
from pagewise.sources.landing import all_fields_null, json_files
from pagewise.sources.tables import landing_listing, manifest_entries, table_files
from pagewise.sources.versioned import (
    MANIFEST_SCHEMA,
    VersionedTable,
    path_exists,
    read_text,
    write_quarantine,
    write_text,
)
from pagewise.spec import SPENDING

#: A file beside the arrived rows: the folders of the table as it was before the stream.
BEFORE = "_BEFORE"


def landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 100) -> DataFrame:
    """Landed JSON page files as a stream of records with their file path (fixed all-text schema)."""
    return (
        spark.readStream.schema(SPENDING.raw_schema)
        .option("mode", "PERMISSIVE")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.json")
        .json(landing_root)
        .select(F.col("_metadata.file_path").alias(SPENDING.file_column), *SPENDING.wide_fields)
    )


def records_stream(
    spark: SparkSession, folder: str, name_glob: str = "*", files_per_batch: int = 100
) -> DataFrame:
    """Parquet files of landed records (file path plus fields) in ``folder`` read as a stream."""
    schema = f"{SPENDING.file_column} string, " + ", ".join(f"`{c}` string" for c in SPENDING.wide_fields)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", name_glob)
        .parquet(folder)
    )


def run_to_end(stream: DataFrame, checkpoint: str, handle_batch) -> None:
    """Consume everything present with ``handle_batch`` (a foreachBatch function), then stop."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def arrived_schema() -> T.StructType:
    """Typed long rows with the file they come from and whether that record was cut off."""
    mark = [T.StructField(SPENDING.file_column, T.StringType()), T.StructField("cut_off", T.BooleanType())]
    return T.StructType(mark + SPENDING.long_schema.fields)


def settle(table: VersionedTable, arrived: VersionedTable, quarantine_root: str) -> DataFrame:
    """Merge the arrived rows of readable files into the table as it was before the stream; the readable files.

    A file is unreadable if any of its rows was cut off, whenever that row arrived. Then none of its rows count,
    also if an earlier merge had them.
    """
    spark = table.spark
    before = read_text(spark, f"{arrived.root}/{BEFORE}").splitlines()
    rows = arrived.read()
    bad = stored(rows.where("cut_off").select(SPENDING.file_column).distinct(), "unreadable")
    write_quarantine(bad.withColumnRenamed(SPENDING.file_column, "path"), quarantine_root, "unreadable_files")
    good = rows.join(bad, SPENDING.file_column, "left_anti")
    table.write(merge_keep_best(table.read_folders(before), good))
    return good.select(F.col(SPENDING.file_column).alias("path")).distinct()


def ingest_stream(
    stream: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    quarantine_root: str,
    listing: DataFrame | None = None,
    consumed: DataFrame | None = None,
    manifest: VersionedTable | None = None,
) -> DataFrame:
    """Run the streaming ingest to the end of the present files and return the final table.

    Micro-batches only add their rows, by file, to a table beside ``checkpoint``. One merge at the end of the run
    writes the next version of ``table``, so the result doesn't depend on how files are split over batches. A replayed
    batch adds rows again, which keep-best ignores. A run that ended before its merge is completed by the next.

    ``listing`` (optional) restricts records to listed '.json' files; ``consumed`` paths (e.g. a
    manifest from batch runs) count as already processed.
    """
    spark = table.spark
    arrived = VersionedTable(spark, f"{checkpoint.rstrip('/')}-rows", arrived_schema())
    if not path_exists(spark, f"{arrived.root}/{BEFORE}"):
        write_text(spark, f"{arrived.root}/{BEFORE}", "\n".join(table.folders()))
    if listing is not None:
        listed = json_files(listing).select(F.col("path").alias(SPENDING.file_column))
        stream = stream.join(listed, SPENDING.file_column, "left_semi")

    def add(batch: DataFrame, batch_id: int) -> None:
        if consumed is not None:
            done = consumed.select(normalize_scheme("path").alias("_done"))
            batch = batch.join(done, normalize_scheme(SPENDING.file_column) == F.col("_done"), "left_anti")
        marked = batch.withColumn("cut_off", all_fields_null())
        arrived.append(normalize(marked, keep=(SPENDING.file_column, "cut_off")))

    run_to_end(stream, checkpoint, add)
    settled = f"{arrived.current_path()}/_SETTLED"
    if arrived.has_versions() and not path_exists(spark, settled):
        files = settle(table, arrived, f"{quarantine_root}/{run_dir(spark, 'run').rsplit('-', 1)[-1]}")
        if manifest is not None:
            earlier = consumed.select("path") if consumed is not None else spark.createDataFrame([], MANIFEST_SCHEMA)
            manifest.write(earlier.unionByName(files).distinct())
        write_text(spark, settled)
    return table.read()


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest as a restartable stream over the landed records; the final processed table."""
    work = run_dir(spark, "streaming_ingest")
    seed = data_dir.rstrip("/")
    return ingest_stream(
        records_stream(spark, *table_files(spark, data_dir, "spending_records")),
        processed_store(spark, work, f"{seed}/processed_spending.parquet"),
        f"{work}/checkpoint",
        f"{work}/quarantine",
        listing=landing_listing(spark, data_dir),
        consumed=manifest_entries(spark, data_dir),
        manifest=manifest_store(spark, work, f"{seed}/manifest_entries.parquet"),
    )


def streaming_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best row per drug, manufacturer and year, maintained as landed records stream in."""
    work = run_dir(spark, "streaming_keep_best")
    return ingest_stream(
        records_stream(spark, *table_files(spark, data_dir, "spending_records")),
        processed_store(spark, work),
        f"{work}/checkpoint",
        f"{work}/quarantine",
    )
