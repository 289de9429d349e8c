"""The landing zone: listing page files, reading them, and telling readable files from cut-off ones.

A landed file is a one-line JSON array of flat records. Read with a fixed all-text schema in
permissive mode, a cut-off file comes back as a row whose record fields are all NULL; such a file
is unreadable as a whole and is quarantined so that it can be fetched again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.json_record import parse_record
from pagewise.session import stored
from pagewise.sources.paged import raw_elements
from pagewise.spec import SPENDING, DatasetSpec


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List files under ``root`` as (path, size_bytes, modified_at) without reading their content.

    An absent folder lists as empty instead of failing.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = "path string, size_bytes bigint, modified_at timestamp"
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    filled = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(root)
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    # Spark's file sources skip empty files, so those come from the file system's own listing.
    listed = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, glob)) or []
    empty = [
        (s.getPath().toString(), 0, s.getModificationTime()) for s in listed if s.getLen() == 0 and s.isFile()
    ]
    if not empty:
        return filled
    rows = spark.createDataFrame(empty, "path string, size_bytes bigint, ms bigint")
    return filled.unionByName(rows.select("path", "size_bytes", F.timestamp_millis("ms").alias("modified_at")))


def read_landed_json(
    spark: SparkSession, paths: list[str] | str, spec: DatasetSpec = SPENDING
) -> DataFrame:
    """Read landed JSON page files with the fixed all-text schema, keeping each record's file.

    Extra fields are dropped and missing ones read as NULL. Parsing is permissive so that a cut-off
    file surfaces as an all-NULL row (see ``unreadable_files``) instead of failing the whole run.
    """
    return (
        spark.read.schema(spec.raw_schema)
        .option("mode", "PERMISSIVE")
        .json(paths)
        .select(F.col("_metadata.file_path").alias(spec.file_column), *spec.wide_fields)
    )


def read_landed_pages(spark: SparkSession, paths: list[str] | str, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Like ``read_landed_json``, but with each value exactly as the page has it.

    Spark's JSON reader writes unquoted numbers anew ('1e3' as '1000.0'). Here each page, a file of bounded size,
    is split into its records, and these are parsed strictly. A file that is no JSON array is one all-NULL row.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch.path, batch.value):
                try:
                    records = raw_elements(text)
                except (ValueError, IndexError):
                    records = [None]
                yield pd.DataFrame({"path": path, "record": records}, dtype=object)

    pages = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    records = pages.mapInPandas(split, "path string, record string")
    parsed = records.select("path", parse_record(spec.wide_fields)("record").alias("parsed"))
    return parsed.select(F.col("path").alias(spec.file_column), *[f"parsed.{c}" for c in spec.wide_fields])


def all_fields_null(spec: DatasetSpec = SPENDING) -> Column:
    """True for a record whose every field is NULL: the mark of a cut-off file.

    Written as a conjunction of IS NULL tests so that, as a filter, it is pushed into the Parquet
    scan and row groups without NULLs are skipped from their statistics.
    """
    cond = F.col(spec.wide_fields[0]).isNull()
    for c in spec.wide_fields[1:]:
        cond = cond & F.col(c).isNull()
    return cond


def unreadable_files(records: DataFrame, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Distinct paths of files that hold at least one all-NULL record."""
    return records.where(all_fields_null(spec)).select(spec.file_column).distinct()


def readable_records(records: DataFrame, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Records of files that are not unreadable (all rows of an unreadable file are left out).

    The unreadable paths are found first and written to the session's shared folder. The planner then
    knows their size: it broadcasts them while they are few, and the records are not shuffled.
    """
    return records.join(stored(unreadable_files(records, spec), "unreadable"), spec.file_column, "left_anti")


def json_files(listing: DataFrame) -> DataFrame:
    """Listing entries whose name ends in '.json' (case-sensitive)."""
    return listing.where(F.col("path").endswith(".json"))


def read_json_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Paths from a JSON manifest of the form {"processed_files": [uri, ...]}.

    A missing file, or a document without the key, is the empty set; a document that can't be read fails.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = spark.createDataFrame([], "path string")
    if not fs.exists(p):
        return empty
    schema = "processed_files array<string>"
    doc = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return doc.select(F.explode("processed_files").alias("path")).distinct()
