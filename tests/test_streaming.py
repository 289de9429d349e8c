"""Streaming jobs: final results equal the batch jobs, and restarts resume without reprocessing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pagewise.plans import extract, ingest, landing
from pagewise.session import run_dir
from pagewise.streaming import counts
from pagewise.streaming import extract as stream_extract
from pagewise.streaming import ingest as stream_ingest


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_ingest_equals_incremental(spark, sf001):
    same(stream_ingest.streaming_ingest(spark, sf001), ingest.incremental_ingest(spark, sf001))


def test_streaming_keep_best_equals_full_reload(spark, sf001):
    same(stream_ingest.streaming_keep_best(spark, sf001), ingest.full_reload(spark, sf001))


def test_streaming_extract_equals_resumable_extract(spark, sf001):
    same(stream_extract.streaming_extract(spark, sf001), extract.resumable_extract(spark, sf001))


def test_keep_best_stream_restart_resumes(spark, sf001):
    """Split the landed records into one file per landed page, stream two files, stop, restart."""
    work = run_dir(spark, "test-stream-restart")
    src = f"{work}/records"
    recs = spark.read.parquet(f"{sf001}/spending_records.parquet")
    files = sorted({r.file_path for r in recs.select("file_path").distinct().collect()})
    # Re-write as flat Parquet files, one per landed page, so that batches hold whole pages.
    for i, f in enumerate(files):
        recs.where(F.col("file_path") == f).coalesce(1).write.parquet(f"{work}/staging/part{i:03d}")
    for i, f in enumerate(files):
        staged = [p for p in os.listdir(f"{work}/staging/part{i:03d}") if p.endswith(".parquet")]
        os.makedirs(src, exist_ok=True)
        os.rename(f"{work}/staging/part{i:03d}/{staged[0]}", f"{src}/page{i:03d}.parquet")
    table = ingest.processed_store(spark, work)
    ckpt = f"{work}/checkpoint"
    def stream():
        return stream_ingest.records_stream(spark, src, "*.parquet", files_per_batch=3)

    stream_ingest.ingest_stream(stream(), table, ckpt, f"{work}/q")
    first_versions = table.current_path()
    stream_ingest.ingest_stream(stream(), table, ckpt, f"{work}/q")
    assert table.current_path() == first_versions  # nothing new: no batch, no new version
    same(table.read(), ingest.full_reload(spark, sf001))


def test_stream_over_landed_json_pages_equals_batch(spark, sf0001):
    import datetime as dt

    from pagewise.plans.extract import paged_read_waves, land_records, table_fetcher
    from pagewise.plans.ingest import ingest_new_files, manifest_store, processed_store
    from pagewise.sources.landing import list_files, read_landed_json

    work = run_dir(spark, "test-json-stream")
    landing_root = f"{work}/landing"
    empty = spark.createDataFrame([], "path string, size_bytes bigint, modified_at timestamp")
    rows = paged_read_waves(spark, table_fetcher(sf0001), 0, 40, f"{work}/pages")
    land_records(spark, rows, empty, 0, 40, dt.date(2026, 2, 1), landing_root, f"{work}/bodies")
    listing = list_files(spark, landing_root)
    batch = ingest_new_files(
        spark, listing, read_landed_json(spark, landing_root),
        processed_store(spark, f"{work}/batch"), manifest_store(spark, f"{work}/batch"), f"{work}/batch-run",
    )
    streamed = stream_ingest.ingest_stream(
        stream_ingest.landing_stream(spark, landing_root, files_per_batch=2),
        processed_store(spark, f"{work}/stream"),
        f"{work}/checkpoint",
        f"{work}/quarantine",
    )
    same(streamed, batch.table)


def test_streaming_jobs_match_sql(spark, sf001):
    from pagewise.streaming.counts import STREAMING_HIGH_WATER_MARK_SQL
    from tests.compare import assert_same, duck

    con = duck(sf001)
    assert_same(counts.streaming_high_water_mark(spark, sf001), con, STREAMING_HIGH_WATER_MARK_SQL)
    assert_same(stream_extract.streaming_extract(spark, sf001), con, extract.RESUMABLE_EXTRACT_SQL)


def made_up_records(spark, offsets, path):
    """A made-up remote with records at the given offsets only."""
    spark.createDataFrame([(o, f'{{"Brnd_Name": "B{o}"}}') for o in offsets], "row_offset bigint, record string").write.parquet(path)
    return {"kind": "table", "path": path}


def test_extract_stream_restarts_the_next_day(spark, tmp_path):
    """Offset 9, the last of a page, is missing; the second day the remote has grown."""
    import datetime as dt

    from pagewise.sources.landing import list_files

    def run(offsets, day):
        fetcher = made_up_records(spark, offsets, str(tmp_path / f"remote-{day}"))
        folders = [str(tmp_path / name) for name in ("landing", "checkpoint", "log")]
        rows = stream_extract.extract_stream(spark, fetcher, 0, *folders, dt.date(2026, 1, day), page_size=5)
        return sorted((r.row_offset, r.file_name) for r in rows.collect()), list_files(spark, folders[0]).count()

    first, files = run([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11], 1)
    assert [o for o, _ in first] == [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11] and files == 3
    assert first[8][1] == "spending_data_5_10_2026-01-01.json" and first[10][1] == "spending_data_10_12_2026-01-01.json"
    assert run([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11], 2) == (first, 3)
    third, files = run([*range(9), 10, 11, 12, 13], 3)
    assert third[:11] == first and files == 4
    assert third[11:] == [(12, "spending_data_12_14_2026-01-03.json"), (13, "spending_data_12_14_2026-01-03.json")]


def test_file_split_over_batches_gives_the_batch_result(spark, tmp_path):
    """Made-up records of a cut-off file arrive before and after the row that shows it, over two runs."""
    columns = ["file_path", *ingest.SPENDING.wide_fields]
    schema = ", ".join(f"`{c}` string" for c in columns)

    def record(file, brand=None, spending=None):
        return tuple({"file_path": file, "Brnd_Name": brand, "Tot_Spndng_2018": spending}.get(c) for c in columns)

    parts = [
        [record("cut.json", "A", "900"), record("good.json", "A", "5")],
        [record("cut.json"), record("good.json", "B", "7")],
        [record("cut.json", "C", "1")],
    ]
    results = []
    for name, order in (("ahead", [0, 1, 2]), ("behind", [2, 1, 0])):
        table = ingest.processed_store(spark, str(tmp_path / name))
        for i in order:
            spark.createDataFrame(parts[i], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name / "in"))
            stream = stream_ingest.records_stream(spark, str(tmp_path / name / "in"), "*.parquet", files_per_batch=1)
            found = stream_ingest.ingest_stream(stream, table, str(tmp_path / name / "ck"), str(tmp_path / name / "q"))
        results.append(sorted((r.brand_name, r.total_spending) for r in found.where("year = '2018'").collect()))
    assert results == [[("A", 5.0), ("B", 7.0)]] * 2


def in_folders(spark, data_dir, folder, *names):
    """The tables as folders of several files each."""
    for name in names:
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_cursor_stream_reads_a_listing_of_several_files(spark, sf0001, tmp_path):
    data = in_folders(spark, sf0001, tmp_path, "landing_files")
    same(counts.streaming_high_water_mark(spark, data), counts.streaming_high_water_mark(spark, sf0001))


def test_cursor_stream_without_any_file_starts_at_zero(spark, tmp_path):
    (tmp_path / "landing_files.parquet").mkdir()
    assert counts.streaming_high_water_mark(spark, str(tmp_path)).collect() == [(0, 0)]


def test_landing_counts_stream_reads_tables_of_several_files(spark, sf0001, tmp_path):
    data = in_folders(spark, sf0001, tmp_path, "landing_files", "spending_records")
    same(counts.streaming_landing_counts(spark, data), landing.landing_by_day(spark, sf0001))
