"""Access to the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewise.sources.versioned import is_folder, path_exists
from pagewise.spec import SPENDING, DatasetSpec


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, name pattern) of the files of a table, for streams; it may be one file or a folder of them."""
    folder = data_dir.rstrip("/")
    file = f"{name}.parquet"
    return (f"{folder}/{file}", "*") if is_folder(spark, f"{folder}/{file}") else (folder, file)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores over all cores.

    Record jobs spend most of their time per value (parsing and typing text), so a small input
    that arrives as one or two splits (a daily increment, a compact file) would otherwise run on
    one core. Large inputs already have many splits and are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def landed_records(spark: SparkSession, data_dir: str, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Landed records (file path plus the all-text record fields), as an earlier read left them."""
    df = read_table(spark, data_dir, "spending_records")
    return spread(df.select(spec.file_column, *spec.wide_fields))


def processed_table(spark: SparkSession, data_dir: str, spec: DatasetSpec = SPENDING) -> DataFrame:
    """The typed long table that earlier runs left behind, in the long layout."""
    return read_table(spark, data_dir, "processed_spending").select(*spec.long_columns)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the landing zone: path, size_bytes, modified_at."""
    return read_table(spark, data_dir, "landing_files").select("path", "size_bytes", "modified_at")


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths an earlier run reported as processed; none when there is no manifest yet."""
    if not path_exists(spark, f"{data_dir.rstrip('/')}/manifest_entries.parquet"):
        return spark.createDataFrame([], "path string")
    return read_table(spark, data_dir, "manifest_entries").select("path")


def source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remote dataset: one raw JSON record per offset."""
    return read_table(spark, data_dir, "source_records").select("row_offset", "record")


def source_records_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remote dataset for per-record parsing, spread over all cores when it is small."""
    return spread(source_records(spark, data_dir))
