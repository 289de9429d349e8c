"""Writes page files from the executors, each under its exact name and never over another file.

Bodies are first written to a hidden folder inside the landing folder. Each task reports the first name it found
taken, and only pages before the first of these are then moved into place, again by the executors. If a move fails,
the pages behind it are taken back. So landed pages have no gap after a failure, and neither bodies nor renames
pass the driver. If the whole job is killed while pages move, ``backfill_gaps`` lands what is missing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from pagewise.session import run_dir


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 16 * 1024 * 1024):
    """Jobs run inside pass rows to Python in batches of about ``most_bytes``.

    By default only the number of rows is limited, and a batch of long texts such as page bodies can hold a whole partition.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def open_folder(path: str):
    """(file system, path on it) as the executors reach ``path``."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", path)))


def _exists(fs, path: str) -> bool:
    return fs.get_file_info(path).type.name != "NotFound"


@dataclass
class Prepared(WriterCommitMessage):
    """What a task reports: the start of its first page whose name is taken."""

    refused: int | None


class PageWriter(DataSourceWriter):
    """Writes the bodies of pages (file_name, page_start, body) to the hidden folder."""

    def __init__(self, options: dict):
        self.landing, self.folder = options["landing"], options["folder"]

    def write(self, iterator: Iterator[Row]) -> Prepared:
        fs, landing = open_folder(self.landing)
        folder = f"{landing}/{self.folder}"
        fs.create_dir(folder, recursive=True)
        refused = []
        for page in iterator:
            if _exists(fs, f"{landing}/{page.file_name}"):
                refused.append(page.page_start)
                continue
            part = f"{folder}/{uuid.uuid4().hex}.part"  # a repeated attempt never meets a half-written file
            with fs.open_output_stream(part) as out:
                out.write(page.body.encode("utf-8"))
            fs.move(part, f"{folder}/{page.file_name}")
        return Prepared(min(refused, default=None))

    def commit(self, messages: list[Prepared | None]) -> None:
        """Leave one file whose name says where publishing has to stop."""
        fs, landing = open_folder(self.landing)
        stop = min((m.refused for m in messages if m and m.refused is not None), default=None)
        fs.create_dir(f"{landing}/{self.folder}-stop", recursive=True)
        if stop is not None:
            fs.open_output_stream(f"{landing}/{self.folder}-stop/{stop}").close()


class PageFiles(DataSource):
    """The sink as a data source (format ``page_files``)."""

    @classmethod
    def name(cls):
        return "page_files"

    def schema(self):
        return "file_name string, page_start bigint, body string"

    def writer(self, schema, overwrite):
        return PageWriter(self.options)


def _move(names: DataFrame, source: str, target: str) -> DataFrame:
    """Move the files ``names`` (file_name, page_start) between folders; (file_name, page_start, moved)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (fs, old), (_, new) = open_folder(source), open_folder(target)
        for batch in batches:
            moved = []
            for name in batch.file_name:
                waiting, taken = _exists(fs, f"{old}/{name}"), _exists(fs, f"{new}/{name}")
                if waiting and not taken:
                    fs.move(f"{old}/{name}", f"{new}/{name}")
                moved.append(waiting != taken)  # only taken: an earlier attempt of this task moved it
            yield batch.assign(moved=moved)

    path = run_dir(names.sparkSession, "moved-pages")
    names.mapInPandas(run, "file_name string, page_start bigint, moved boolean").write.parquet(path)
    return names.sparkSession.read.parquet(path)


def publish_pages(spark: SparkSession, pages: DataFrame, landing_root: str) -> DataFrame:
    """Write each page (file_name, page_start, body) as a file under ``landing_root``; the published ones.

    Fails if a page can't be published. Pages before the first such page are landed then, and none behind it.
    """
    landing_root, folder = landing_root.rstrip("/"), f"_prepared-{uuid.uuid4().hex[:12]}"
    spark.dataSource.register(PageFiles)
    sink = pages.select("file_name", "page_start", "body").write.format("page_files").mode("append")
    with small_batches(spark):
        sink.option("landing", landing_root).option("folder", folder).save()
    fs, root = open_folder(landing_root)
    stop = next((int(f.base_name) for f in fs.get_file_info(FileSelector(f"{root}/{folder}-stop"))), None)
    names = pages.select("file_name", "page_start")
    if stop is not None:
        names = names.where(F.col("page_start") < stop)
    done = _move(names, f"{landing_root}/{folder}", landing_root)
    failed = done.where("not moved").agg(F.min("page_start")).first()[0]
    if failed is not None:
        behind = done.where(F.col("moved") & (F.col("page_start") > failed)).select("file_name", "page_start")
        _move(behind, landing_root, f"{landing_root}/{folder}")
    if failed is not None or stop is not None:
        raise RuntimeError(f"could not publish the page at {stop if failed is None else failed}; pages before it are landed")
    return done.select("file_name", "page_start")

