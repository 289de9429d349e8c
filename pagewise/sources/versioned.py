"""Versioned Parquet tables: every rewrite goes to a new version folder.

A table lives under ``root`` as ``v000001/``, ``v000002/``, ... and readers take the highest
version that carries Spark's ``_SUCCESS`` marker. A merge therefore never overwrites the data it is
reading, and a failed write leaves the previous version current. An existing unversioned Parquet
table can serve as the starting version (``seed``). One writer per table is assumed.

A version made by appending holds no rows. Its ``_FOLDERS`` file lists the folders of the version before it
and the one with the new rows, so nothing is copied and the older version still reads as before.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A file in the folder of a version made by appending: the folders that hold its rows, one a line.
FOLDERS = "_FOLDERS"
VERSION_DIR = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create the small file ``path``; fails if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of the small file ``path``."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, in ascending order."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = VERSION_DIR.match(name)
        if status.isDirectory() and m:
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(m.group(1)))
    return sorted(found)


class VersionedTable:
    """A Parquet table rewritten as numbered versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed

    def version_path(self, n: int) -> str:
        return f"{self.root}/v{n:06d}"

    def current_path(self) -> str | None:
        versions = committed_versions(self.spark, self.root)
        if versions:
            return self.version_path(versions[-1])
        return self.seed if self.seed and path_exists(self.spark, self.seed) else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def has_versions(self) -> bool:
        """True once a version has been written here (a seed alone does not count)."""
        return bool(committed_versions(self.spark, self.root))

    def merged(self) -> bool:
        """True if the current version was written as a whole, so that a merge left one row per key."""
        return self.has_versions() and not path_exists(self.spark, f"{self.current_path()}/{FOLDERS}")

    def folders(self) -> list[str]:
        """The folders that hold the rows of the current version."""
        path = self.current_path()
        if path and path_exists(self.spark, f"{path}/{FOLDERS}"):
            return read_text(self.spark, f"{path}/{FOLDERS}").splitlines()
        return [path] if path else []

    def read(self) -> DataFrame:
        """The current version; an empty table of the given schema when there is none yet."""
        return self.read_folders(self.folders())

    def read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def next_path(self) -> str:
        versions = committed_versions(self.spark, self.root)
        return self.version_path((versions[-1] if versions else 0) + 1)

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path; never replaces a version."""
        path = self.next_path()
        df.select(*self.schema.names).write.mode("errorifexists").parquet(path)
        return path

    def append(self, df: DataFrame) -> str:
        """Add ``df`` to the rows of the current version, as a new version that leaves these rows where they are."""
        rows = f"{self.root}/rows-{uuid.uuid4().hex[:12]}"
        df.select(*self.schema.names).write.mode("errorifexists").parquet(rows)
        path = self.next_path()
        write_text(self.spark, f"{path}/{FOLDERS}", "\n".join([*self.folders(), rows]))
        write_text(self.spark, f"{path}/_SUCCESS")
        return path


MANIFEST_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


def write_quarantine(df: DataFrame, root: str, kind: str) -> str:
    """Append rows set aside for review under ``{root}/{kind}``."""
    path = f"{root.rstrip('/')}/{kind}"
    df.write.mode("append").parquet(path)
    return path
