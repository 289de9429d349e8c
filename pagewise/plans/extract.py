"""The paged extract: read the remote past the landing cursor and land it as page files.

Pages are read in waves of parallel pages; each wave is written to a staging table under the run
folder (so nothing is fetched twice and lineage stays short) and the read stops at the first page
without records. Landed pages are built with one bounded group per page (at most
``page_size`` records) and published by the executors under their exact names, never replacing a
file and stopping at the first page that cannot be published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.names import page_name
from pagewise.plans.landing import cursor_of
from pagewise.session import run_dir
from pagewise.sources.page_files import publish_pages
from pagewise.sources.paged import next_offset, read_pages
from pagewise.sources.tables import landing_listing, source_records
from pagewise.spec import PAGE_PREFIX

DEFAULT_RUN_DATE = dt.date(2025, 12, 31)
#: Waves grow until each task reads so many pages, so that a large remote doesn't take one Spark job per few pages.
MOST_PAGES_PER_TASK = 64
OUTPUT_SCHEMA = "file_name string, row_offset bigint, record string"


def paged_read_waves(
    spark: SparkSession,
    fetcher: dict,
    start: int,
    page_size: int,
    staging: str,
    wave_pages: int | None = None,
    past_gaps: bool = False,
) -> DataFrame:
    """All records from ``start`` up to the first page without any, staged wave by wave.

    The first wave has ``wave_pages`` pages, one per task; each wave after it has twice as many, up to a limit.
    With ``past_gaps`` a page without records is no end as long as the remote has later ones.
    """
    tasks = wave_pages or max(4, spark.sparkContext.defaultParallelism * 2)
    offset, wave, per_task = start, 0, 1
    while True:
        path = f"{staging}/wave={wave:06d}"
        wave_pages = tasks * per_task
        read_pages(spark, fetcher, offset, page_size, wave_pages, per_task).write.mode("errorifexists").parquet(path)
        counts = dict(
            spark.read.parquet(path).groupBy("page_start").count().collect()
        )  # at most wave_pages rows
        pages = [offset + i * page_size for i in range(wave_pages)]
        stop = next((p for p in pages if not counts.get(p)), None)
        offset, wave, per_task = offset + wave_pages * page_size, wave + 1, min(2 * per_task, MOST_PAGES_PER_TASK)
        if stop is not None and past_gaps and (later := next_offset(fetcher, offset)) is not None:
            offset, stop = later - (later - start) % page_size, None
        elif stop is not None:
            break
    records = spark.read.parquet(staging).select("row_offset", "record")
    return records if past_gaps else records.where(F.col("row_offset") < stop)


def table_fetcher(data_dir: str) -> dict:
    """A fetcher serving pages from the source_records snapshot of a data folder."""
    return {"kind": "table", "path": f"{data_dir.rstrip('/')}/source_records.parquet"}


def paged_read(spark: SparkSession, data_dir: str, start: int = 0, page_size: int = 1000) -> DataFrame:
    """Every remote record at or above ``start``, read page by page in parallel."""
    staging = f"{run_dir(spark, 'paged_read')}/pages"
    return paged_read_waves(spark, table_fetcher(data_dir), start, page_size, staging)


# --- building and publishing pages ------------------------------------------------------------

def build_pages(records: DataFrame, start: int, page_size: int, run_date: dt.date, last_offset: int) -> DataFrame:
    """One row per page: file_name, page_start, page_end, record_count and the JSON array body."""
    page = (F.lit(start) + F.floor((F.col("row_offset") - start) / page_size) * page_size).cast("bigint")
    grouped = records.where(F.col("row_offset") >= start).groupBy(page.alias("page_start")).agg(
        F.sort_array(F.collect_list(F.struct("row_offset", "record"))).alias("_rows")
    )
    page_end = F.least(F.col("page_start") + page_size, F.lit(last_offset + 1)).cast("bigint")
    return grouped.select(
        page_name(PAGE_PREFIX, F.col("page_start"), page_end, F.lit(run_date)).alias("file_name"),
        "page_start",
        page_end.alias("page_end"),
        F.size("_rows").cast("bigint").alias("record_count"),
        F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["record"]), ","), F.lit("]")).alias("body"),
    )


def refuse_landed_ranges(listing: DataFrame, start: int) -> None:
    """Fail if pages from ``start`` could overlap a landed range, i.e. start is below the cursor."""
    cursor = int(cursor_of(listing).first()[0])
    if start < cursor:
        raise RuntimeError(f"offsets from {start} are already landed up to {cursor}")


def land_records(
    spark: SparkSession,
    records: DataFrame,
    listing: DataFrame,
    start: int,
    page_size: int,
    run_date: dt.date,
    landing_root: str,
    staging: str,
) -> DataFrame:
    """Land ``records`` (row_offset, record) from ``start`` as page files; return what was landed."""
    last = records.agg(F.max("row_offset")).first()[0]
    if last is None or last < start:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    refuse_landed_ranges(listing, start)
    pages = stage_pages(spark, build_pages(records, start, page_size, run_date, int(last)), staging)
    publish_pages(spark, pages, landing_root)
    page = (F.lit(start) + F.floor((F.col("row_offset") - start) / page_size) * page_size).cast("bigint")
    return (
        records.where(F.col("row_offset") >= start)
        .withColumn("page_start", page)
        .join(pages.select("page_start", "file_name"), "page_start")
        .select("file_name", "row_offset", "record")
    )


def stage_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write built pages once so that publishing and reporting read them instead of rebuilding."""
    pages.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def resumable_extract_into(
    spark: SparkSession,
    fetcher: dict,
    listing: DataFrame,
    landing_root: str,
    work: str,
    run_date: dt.date,
    page_size: int = 1000,
) -> DataFrame:
    """Read past the landing cursor and land every new record; returns (file_name, row_offset, record)."""
    cursor = int(cursor_of(listing).first()[0])
    records = paged_read_waves(spark, fetcher, cursor, page_size, f"{work}/pages")
    return land_records(spark, records, listing, cursor, page_size, run_date, landing_root, f"{work}/bodies")


def resumable_extract(
    spark: SparkSession, data_dir: str, page_size: int = 1000, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Continue the extract from the landing cursor, landing new pages in a new landing folder."""
    work = run_dir(spark, "resumable_extract")
    return resumable_extract_into(
        spark, table_fetcher(data_dir), landing_listing(spark, data_dir), f"{work}/landing", work, run_date, page_size
    )


def page_files(
    spark: SparkSession,
    data_dir: str,
    start: int = 0,
    page_size: int = 1000,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """The page files a landing run would write from ``start``; bodies are written as files too."""
    records = source_records(spark, data_dir)
    last = records.agg(F.max("row_offset")).first()[0]
    if last is None or last < start:
        return spark.createDataFrame([], "file_name string, page_start bigint, page_end bigint, record_count bigint, body string")
    work = run_dir(spark, "page_files")
    pages = stage_pages(spark, build_pages(records, start, page_size, run_date, int(last)), f"{work}/pages")
    publish_pages(spark, pages, f"{work}/landing")
    return pages


PAGE_FILES_SQL = """WITH r AS (SELECT row_offset, record, row_offset // 1000 * 1000 AS s FROM source_records WHERE row_offset >= 0),
m AS (SELECT max(row_offset) AS last FROM source_records)
SELECT 'spending_data_' || s || '_' || least(s + 1000, m.last + 1) || '_2025-12-31.json' AS file_name,
  s AS page_start, least(s + 1000, m.last + 1) AS page_end, count(*) AS record_count,
  '[' || string_agg(record, ',' ORDER BY row_offset) || ']' AS body
FROM r, m GROUP BY s, m.last"""

PAGED_READ_SQL = "SELECT row_offset, record FROM source_records WHERE row_offset >= 0"


def _resumable_extract_sql(page_size: int = 1000, run_date: str = "2025-12-31") -> str:
    from pagewise.plans.landing import HIGH_WATER_MARK_SQL

    return f"""WITH c AS ({HIGH_WATER_MARK_SQL}), m AS (SELECT max(row_offset) AS last FROM source_records),
r AS (SELECT s.row_offset, s.record, c.next_offset + (s.row_offset - c.next_offset) // {page_size} * {page_size} AS ps
  FROM source_records s, c WHERE s.row_offset >= c.next_offset)
SELECT 'spending_data_' || ps || '_' || least(ps + {page_size}, m.last + 1) || '_{run_date}.json' AS file_name,
  row_offset, record FROM r, m"""


RESUMABLE_EXTRACT_SQL = _resumable_extract_sql()
