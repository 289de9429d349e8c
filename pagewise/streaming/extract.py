"""The paged extract as a stream: a streaming Python Data Source whose offsets are record offsets.

Each micro-batch covers pages of consecutive offsets. To find where they end, the driver asks the remote for
single records; the executors fetch the pages and write them as files. Progress is in the checkpoint and in the
landed files, so a restart resumes after the last landed page and lands no offset twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from pagewise.functions.names import base_name, page_name, start_offset
from pagewise.plans.extract import DEFAULT_RUN_DATE, table_fetcher
from pagewise.plans.landing import cursor_of
from pagewise.session import run_dir
from pagewise.sources.landing import list_files
from pagewise.sources.page_files import publish_pages
from pagewise.sources.paged import fetch_page, next_offset
from pagewise.sources.tables import landing_listing
from pagewise.sources.versioned import path_exists
from pagewise.spec import PAGE_PREFIX


SCHEMA = "page_start bigint, page_end bigint, row_offset bigint, record string"


class PageRange(InputPartition):
    """Offsets [start, end) of one page of a micro-batch."""

    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start, self.end = start, end


def page_end(fetcher: dict, start: int, page_size: int) -> int:
    """Where the page from ``start`` ends: behind the remote's last record at most, ``start`` if it has no records.

    Offsets may be missing anywhere in the page. Only single records are asked for.
    """
    first = next_offset(fetcher, start)
    if first is None or first >= start + page_size:
        return start
    if next_offset(fetcher, start + page_size) is not None:
        return start + page_size
    return bisect_left(range(first, start + page_size), True, key=lambda at: next_offset(fetcher, at) is None) + first


class PagedStreamReader(DataSourceStreamReader):
    """Streaming reader whose offsets are record offsets of the remote."""

    def __init__(self, options: dict):
        self.fetcher = json.loads(options["fetcher"])
        self.start = int(options.get("start", 0))
        self.page_size = int(options.get("page_size", 1000))
        self.pages_per_batch = int(options.get("pages_per_batch", 16))
        self.known = self.start

    def initialOffset(self) -> dict:
        return {"offset": self.start}

    def latestOffset(self) -> dict:
        """The end of the next pages, at most ``pages_per_batch``, up to the first one without records."""
        for _ in range(self.pages_per_batch):
            end = page_end(self.fetcher, self.known, self.page_size)
            full, self.known = end == self.known + self.page_size, end
            if not full:
                break
        return {"offset": self.known}

    def partitions(self, start: dict, end: dict):
        s, e = int(start["offset"]), int(end["offset"])
        return [PageRange(p, min(p + self.page_size, e)) for p in range(s, e, self.page_size)]

    def read(self, partition: PageRange):
        offset = partition.start
        while offset < partition.end and (rows := fetch_page(self.fetcher, offset, partition.end - offset)):
            for offset, record in rows:
                yield (partition.start, partition.end, offset, record)
            offset += 1

    def commit(self, end: dict) -> None:
        return None


class PagedStreamSource(DataSource):
    """Streaming form of the paged source (format ``paged_stream``)."""

    @classmethod
    def name(cls):
        return "paged_stream"

    def schema(self):
        return SCHEMA

    def streamReader(self, schema):
        return PagedStreamReader(self.options)


def landed_cursor(spark: SparkSession, landing_root: str, start: int) -> int:
    """The first offset from ``start`` on that no page under ``landing_root`` holds."""
    return max(start, int(cursor_of(list_files(spark, landing_root)).first()[0]))


def land_batch(batch: DataFrame, landing_root: str, log: str, run_date: dt.date) -> None:
    """Log the records of a micro-batch and publish its pages from the executors.

    A replayed batch publishes only what is not landed yet, also on a later day.
    """
    spark = batch.sparkSession
    path = f"{log}/{uuid.uuid4().hex}"
    batch.write.parquet(path)
    cursor = landed_cursor(spark, landing_root, 0)
    rows = spark.read.schema(SCHEMA).parquet(path).where(F.col("page_start") >= cursor)
    bodies = rows.groupBy("page_start", "page_end").agg(
        F.sort_array(F.collect_list(F.struct("row_offset", "record"))).alias("_rows")
    )
    pages = bodies.select(
        page_name(PAGE_PREFIX, F.col("page_start"), F.col("page_end"), F.lit(run_date)).alias("file_name"),
        "page_start",
        F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["record"]), ","), F.lit("]")).alias("body"),
    )
    publish_pages(spark, pages, landing_root)


def extract_stream(
    spark: SparkSession,
    fetcher: dict,
    start: int,
    landing_root: str,
    checkpoint: str,
    log: str,
    run_date: dt.date,
    page_size: int = 1000,
) -> DataFrame:
    """Run the streaming extract until the remote has no more records; all rows landed under ``landing_root``.

    A later run goes on behind the last landed page, whatever its date.
    """
    spark.dataSource.register(PagedStreamSource)
    stream = (
        spark.readStream.format("paged_stream")
        .option("fetcher", json.dumps(fetcher))
        .option("start", str(landed_cursor(spark, landing_root, start)))
        .option("page_size", str(page_size))
        .load()
    )
    query = (
        stream.writeStream.foreachBatch(lambda b, i: land_batch(b, landing_root, log, run_date))
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if not path_exists(spark, log):
        return spark.createDataFrame([], "file_name string, row_offset bigint, record string")
    names = list_files(spark, landing_root).select(
        start_offset("path").alias("page_start"), base_name("path").alias("file_name")
    )
    rows = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(log)
    logged = rows.select("page_start", "row_offset", "record").distinct()
    return logged.join(names, "page_start").select("file_name", "row_offset", "record")


def streaming_extract(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The extract from the landing cursor as a restartable stream of pages."""
    work = run_dir(spark, "streaming_extract")
    cursor = int(cursor_of(landing_listing(spark, data_dir)).first()[0])
    return extract_stream(
        spark, table_fetcher(data_dir), cursor, f"{work}/landing", f"{work}/checkpoint", f"{work}/landed", run_date
    )
