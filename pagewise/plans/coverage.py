"""Landing-zone coverage: which offsets are landed, which ranges overlap, which pages came late,
and re-fetching the gaps below the cursor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions.names import base_name, end_offset, page_name, start_offset
from pagewise.operators.dominance import dominance_counts
from pagewise.operators.intervals import coverage_runs, overlapping_pairs
from pagewise.operators.scan import running
from pagewise.plans.extract import DEFAULT_RUN_DATE
from pagewise.plans.landing import cursor_of, file_stats
from pagewise.session import run_dir
from pagewise.sources.page_files import publish_pages
from pagewise.sources.tables import landed_records, landing_listing, source_records
from pagewise.spec import PAGE_PREFIX


def page_ranges(listing: DataFrame, require_order: bool = True) -> DataFrame:
    """Listed page files with integer start and end: path, start, end, size_bytes, modified_at."""
    base = base_name("path")
    rows = listing.where(base.startswith(PAGE_PREFIX) & base.endswith(".json")).select(
        "path", start_offset("path").alias("start"), end_offset("path").alias("end"), "size_bytes", "modified_at"
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    return rows.where(F.col("start") < F.col("end")) if require_order else rows


def landing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered intervals of the remote's offsets and the gaps between them."""
    ranges = page_ranges(landing_listing(spark, data_dir))
    remote_end = source_records(spark, data_dir).agg(F.max("row_offset") + 1).first()[0] or 0
    landed_end = ranges.agg(F.max("end")).first()[0] or 0
    return coverage_runs(ranges, int(max(remote_end, landed_end)))


def freshness(pages: DataFrame, remote_end: int, as_of: dt.date | None = None) -> DataFrame:
    """Per UTC day up to ``as_of`` how far ``pages`` (end, modified_at) lag behind the remote, days without files included.

    Pages are reduced to one row per day first; only these days are put in order.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / 86_400_000_000).cast("int"))
    ends = pages.groupBy(day.alias("day")).agg(F.max("end").alias("end"))
    last = F.lit(as_of) if as_of else F.max("day")
    days = ends.agg(F.min("day").alias("first"), last.alias("last")).where(F.col("first") <= F.col("last"))
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day")).join(ends, "day", "left")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    advanced = F.col("end") > F.coalesce(F.max("end").over(before), F.lit(-1))
    marked = calendar.select("day", F.max("end").over(so_far).alias("landed_end"), F.when(advanced, F.col("day")).alias("advance"))
    behind = F.lit(remote_end).cast("bigint") - F.col("landed_end")
    age = F.date_diff("day", F.max("advance").over(so_far))
    return marked.select(
        "day", "landed_end", F.lit(remote_end).cast("bigint").alias("remote_end"), behind.alias("behind"), age.alias("age_days")
    ).withColumn("stalled", (F.col("behind") > 0) & (F.col("age_days") >= 1))


def landing_freshness(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per day, how far the landed records lag behind the remote's end and how long since they advanced."""
    pages = page_ranges(landing_listing(spark, data_dir)).where(F.col("size_bytes") > 0)
    remote_end = source_records(spark, data_dir).agg(F.max("row_offset") + 1).first()[0] or 0
    return freshness(pages, int(remote_end), as_of)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of page files whose offset ranges intersect, with the intersection."""
    ranges = page_ranges(landing_listing(spark, data_dir)).select(F.col("path").alias("id"), "start", "end")
    return overlapping_pairs(ranges).select(
        F.col("id_a").alias("path_a"), F.col("id_b").alias("path_b"), "overlap_start", "overlap_end", "same_range"
    )


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page files written after some file that starts at a higher offset, with how many."""
    files = page_ranges(landing_listing(spark, data_dir), require_order=False)
    points = files.select(
        F.col("path").alias("id"), F.col("start").alias("x"), F.unix_micros("modified_at").alias("y")
    )
    counts = dominance_counts(points).where(F.col("overtaken") > 0)
    return files.join(counts, files["path"] == counts["id"]).select(
        "path", F.col("start").alias("start_offset"), "modified_at", F.col("overtaken").alias("overtaken_by")
    )


def usable_ranges(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Page ranges of non-empty, readable files."""
    bad = file_stats(records).where(F.col("_bad") == 1).select("path")
    return page_ranges(listing).where(F.col("size_bytes") > 0).join(bad, "path", "left_anti")


def gap_records(gaps: DataFrame, records: DataFrame, page_size: int, run_date: dt.date) -> DataFrame:
    """Assign records (row_offset, record) inside gaps (start, end) to pages cut from each gap start.

    Gap starts and record offsets are merged into one ordered stream; a running max carries the
    latest gap start to each record, so no range join is needed.
    """
    stream = gaps.select(F.col("start").alias("pos"), F.lit(0).alias("kind"), F.col("start").alias("_gap"), F.lit(None).cast("string").alias("record")).unionByName(
        records.select(F.col("row_offset").alias("pos"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("_gap"), "record")
    )
    keyed = stream.withColumn("_order", F.col("pos") * 2 + F.col("kind"))
    carried = running(keyed, "_order", [("_gap", "max", "gap_start")])
    in_gap = (
        carried.where(F.col("kind") == 1)
        .join(gaps.select(F.col("start").alias("gap_start"), F.col("end").alias("gap_end")), "gap_start")
        .where(F.col("pos") < F.col("gap_end"))
    )
    s = (F.col("gap_start") + F.floor((F.col("pos") - F.col("gap_start")) / page_size) * page_size).cast("bigint")
    e = F.least(s + page_size, F.col("gap_end")).cast("bigint")
    return in_gap.select(
        page_name(PAGE_PREFIX, s, e, F.lit(run_date)).alias("file_name"),
        s.alias("page_start"),
        e.alias("page_end"),
        F.col("pos").alias("row_offset"),
        "record",
    )


def backfill_gaps(
    spark: SparkSession, data_dir: str, page_size: int = 1000, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Re-fetch the offsets below the cursor that no usable landed file covers, as new pages."""
    listing = landing_listing(spark, data_dir)
    cursor = int(cursor_of(listing).first()[0])
    empty = spark.createDataFrame([], "file_name string, row_offset bigint, record string")
    if cursor <= 0:
        return empty
    runs = coverage_runs(usable_ranges(listing, landed_records(spark, data_dir)), cursor)
    gaps = runs.where(~F.col("covered")).select(F.col("interval_start").alias("start"), F.col("interval_end").alias("end"))
    rows = gap_records(gaps, source_records(spark, data_dir).where(F.col("row_offset") < cursor), page_size, run_date)
    work = run_dir(spark, "backfill_gaps")
    staged = f"{work}/gap_records"
    rows.write.parquet(staged)
    rows = spark.read.parquet(staged)
    pages = rows.groupBy("file_name", "page_start", "page_end").agg(
        F.sort_array(F.collect_list(F.struct("row_offset", "record"))).alias("_rows")
    ).select(
        "file_name",
        "page_start",
        F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["record"]), ","), F.lit("]")).alias("body"),
    )
    if rows.limit(1).count():
        publish_pages(spark, pages, f"{work}/landing")
    return rows.select("file_name", "row_offset", "record")


# --- reference SQL (brute force over every offset, for small test tables) ---------------------

def _qualifying_sql(require_order: bool = True) -> str:
    from pagewise.plans.landing import SQL_END, SQL_START, _SQL_BASE

    order = "AND s < e" if require_order else ""
    return f"""SELECT * FROM (SELECT path, size_bytes, modified_at, {SQL_START} AS s, {SQL_END} AS e FROM landing_files
  WHERE starts_with({_SQL_BASE}, 'spending_data_') AND ends_with({_SQL_BASE}, '.json'))
WHERE s IS NOT NULL AND e IS NOT NULL {order}"""


LANDING_COVERAGE_SQL = f"""WITH q AS ({_qualifying_sql()}),
u AS (SELECT greatest(coalesce((SELECT max(row_offset) + 1 FROM source_records), 0), coalesce((SELECT max(e) FROM q), 0)) AS u),
o AS (SELECT unnest(range(0, u)) AS off FROM u),
c AS (SELECT off, EXISTS (SELECT 1 FROM q WHERE q.s <= off AND off < q.e) AS cov FROM o),
g AS (SELECT off, cov, off - row_number() OVER (PARTITION BY cov ORDER BY off) AS grp FROM c),
iv AS (SELECT min(off) AS interval_start, max(off) + 1 AS interval_end, cov AS covered FROM g GROUP BY cov, grp)
SELECT interval_start, interval_end, covered,
  CASE WHEN covered THEN (SELECT count(*) FROM q WHERE q.s < interval_end AND q.e > interval_start) ELSE 0 END AS file_count
FROM iv"""

LANDING_FRESHNESS_SQL = f"""WITH q AS (SELECT *, CAST(modified_at AS DATE) AS d FROM ({_qualifying_sql()}) WHERE size_bytes > 0),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM q),
r AS (SELECT day, (SELECT max(e) FROM q WHERE d <= day) AS landed_end FROM c),
t AS (SELECT *, (SELECT coalesce(max(row_offset) + 1, 0) FROM source_records) AS remote_end,
  CAST(day - (SELECT min(o.day) FROM r o WHERE o.landed_end = r.landed_end) AS INTEGER) AS age_days FROM r)
SELECT day, landed_end, remote_end, remote_end - landed_end AS behind, age_days, remote_end > landed_end AND age_days >= 1 AS stalled
FROM t"""

DUPLICATE_LANDINGS_SQL = f"""WITH q AS ({_qualifying_sql()})
SELECT a.path AS path_a, b.path AS path_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
  a.s = b.s AND a.e = b.e AS same_range
FROM q a JOIN q b ON a.path < b.path AND greatest(a.s, b.s) < least(a.e, b.e)"""

LATE_LANDINGS_SQL = f"""WITH q AS ({_qualifying_sql(require_order=False)})
SELECT a.path, a.s AS start_offset, a.modified_at, count(*) AS overtaken_by
FROM q a JOIN q b ON b.s > a.s AND b.modified_at < a.modified_at GROUP BY a.path, a.s, a.modified_at"""


def _backfill_sql(page_size: int = 1000, run_date: str = "2025-12-31") -> str:
    from pagewise.plans.landing import HIGH_WATER_MARK_SQL
    from pagewise.plans.sql import all_null_sql

    return f"""WITH q AS ({_qualifying_sql()}),
usable AS (SELECT * FROM q WHERE size_bytes > 0
  AND path NOT IN (SELECT file_path FROM spending_records WHERE {all_null_sql()})),
cur AS ({HIGH_WATER_MARK_SQL}),
o AS (SELECT unnest(range(0, next_offset)) AS off FROM cur),
gap AS (SELECT off FROM o WHERE NOT EXISTS (SELECT 1 FROM usable WHERE usable.s <= off AND off < usable.e)),
g AS (SELECT off, off - row_number() OVER (ORDER BY off) AS grp FROM gap),
b AS (SELECT off, min(off) OVER (PARTITION BY grp) AS gs, max(off) OVER (PARTITION BY grp) + 1 AS ge FROM g),
p AS (SELECT off, gs + (off - gs) // {page_size} * {page_size} AS ps, ge FROM b)
SELECT 'spending_data_' || ps || '_' || least(ps + {page_size}, ge) || '_{run_date}.json' AS file_name,
  r.row_offset, r.record
FROM p JOIN source_records r ON r.row_offset = p.off"""


BACKFILL_GAPS_SQL = _backfill_sql()
