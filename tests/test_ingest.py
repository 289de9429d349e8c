"""Ingest and extract jobs: results against DuckDB, plus rerun and recovery behaviour."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pagewise.spec import SPENDING
from pagewise.plans import extract, ingest
from pagewise.session import run_dir
from pagewise.sources.landing import list_files
from pagewise.sources.tables import landed_records, landing_listing
from tests.compare import assert_same, duck


def test_incremental_rerun_changes_nothing(spark, sf001):
    work = run_dir(spark, "test-rerun")
    table = ingest.processed_store(spark, work, f"{sf001}/processed_spending.parquet")
    manifest = ingest.manifest_store(spark, work, f"{sf001}/manifest_entries.parquet")
    listing, recs = landing_listing(spark, sf001), landed_records(spark, sf001)
    first = ingest.ingest_new_files(spark, listing, recs, table, manifest, f"{work}/r1")
    assert first.new_files > 0
    second = ingest.ingest_new_files(spark, listing, recs, table, manifest, f"{work}/r2")
    assert second.new_files == 0 and second.table_path == first.table_path
    # Replaying the same batch on top of the merged table changes nothing either.
    again = ingest.upsert_keep_best(table, ingest.normalize(recs.join(
        first.table.sparkSession.read.parquet(first.report_path).where("not unreadable")
        .select(F.col("path").alias("file_path")), "file_path", "left_semi")))
    assert spark.read.parquet(again).exceptAll(first.table).count() == 0
    assert first.table.exceptAll(spark.read.parquet(again)).count() == 0


def test_failure_between_table_and_manifest_is_repaired_by_rerun(spark, sf001):
    work = run_dir(spark, "test-recovery")
    table = ingest.processed_store(spark, work, f"{sf001}/processed_spending.parquet")
    manifest = ingest.manifest_store(spark, work, f"{sf001}/manifest_entries.parquet")
    listing, recs = landing_listing(spark, sf001), landed_records(spark, sf001)
    clean = ingest.ingest_new_files(spark, listing, recs,
                                    ingest.processed_store(spark, work + "/clean", f"{sf001}/processed_spending.parquet"),
                                    ingest.manifest_store(spark, work + "/clean", f"{sf001}/manifest_entries.parquet"),
                                    f"{work}/clean-run")
    # Simulate a crash after the table write: merge into the table but never commit the manifest.
    new = ingest.new_files_of(listing, manifest.read()).select(F.col("path").alias("file_path"))
    ingest.upsert_keep_best(table, ingest.normalized_batch(recs.join(new, "file_path", "left_semi")))
    assert manifest.current_path().endswith("manifest_entries.parquet")
    rerun = ingest.ingest_new_files(spark, listing, recs, table, manifest, f"{work}/rerun")
    assert rerun.table.exceptAll(clean.table).count() == 0 and clean.table.exceptAll(rerun.table).count() == 0


def test_daily_run_lands_pages_then_second_run_changes_nothing(spark, sf001):
    work = run_dir(spark, "test-daily")
    fetcher = extract.table_fetcher(sf001)
    table = ingest.processed_store(spark, work, f"{sf001}/processed_spending.parquet")
    manifest = ingest.manifest_store(spark, work, f"{sf001}/manifest_entries.parquet")
    landing = f"{work}/landing"
    listing, recs = landing_listing(spark, sf001), landed_records(spark, sf001)
    day = dt.date(2026, 1, 2)
    first = ingest.daily_run(spark, fetcher, listing, recs, landing, table, manifest, f"{work}/d1", day)
    landed = list_files(spark, landing).collect()
    assert landed and all(os.path.basename(r.path).endswith("_2026-01-02.json") for r in landed)
    second = ingest.daily_run(spark, fetcher, listing, recs, landing, table, manifest, f"{work}/d2", day)
    assert second.new_files == 0 and second.table_path == first.table_path
    assert len(list_files(spark, landing).collect()) == len(landed)


def test_resumable_extract_lands_everything_past_cursor(spark, sf001):
    out = extract.resumable_extract(spark, sf001, page_size=100)
    con = duck(sf001)
    from pagewise.plans.landing import HIGH_WATER_MARK_SQL

    cursor = con.sql(HIGH_WATER_MARK_SQL).fetchall()[0][0]
    expected = con.sql(f"SELECT count(*) FROM source_records WHERE row_offset >= {cursor}").fetchall()[0][0]
    assert out.count() == expected
    names = {r.file_name for r in out.select("file_name").distinct().collect()}
    assert all(n.startswith(f"spending_data_") and n.endswith("_2025-12-31.json") for n in names)
    assert min(int(n.split("_")[2]) for n in names) == cursor


def test_touched_keys_merge_equals_full_merge(spark, sf001):
    from pagewise.operators.keep_best import keep_best
    from pagewise.plans.merge import merge_keep_best, normalized_batch
    from pagewise.sources.tables import processed_table

    current = keep_best(processed_table(spark, sf001))
    batch = normalized_batch(landed_records(spark, sf001))
    keys = batch.select("brand_name", "generic_name", "manufacturer_name", "year").distinct()
    fast = ingest.touched_keys_merge(current, batch, keys)
    full = merge_keep_best(current, batch)
    assert fast.count() == full.count()
    assert fast.exceptAll(full).count() == 0 and full.exceptAll(fast).count() == 0
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_second_merge_uses_versions_and_stays_idempotent(spark, sf001):
    work = run_dir(spark, "test-two-merges")
    table = ingest.processed_store(spark, work, f"{sf001}/processed_spending.parquet")
    batch = ingest.normalized_batch(landed_records(spark, sf001))
    first = spark.read.parquet(ingest.upsert_keep_best(table, batch))
    second = spark.read.parquet(ingest.upsert_keep_best(table, batch))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_daily_spending_run_matches_sql(spark, sf001):
    assert_same(ingest.daily_spending_run(spark, sf001), duck(sf001), ingest.DAILY_SPENDING_RUN_SQL)


def test_page_files_round_trip(spark, sf0001):
    import glob

    from pagewise.plans.extract import build_pages
    from pagewise.sources.page_files import publish_pages

    work = run_dir(spark, "test-pages")
    records = spark.read.parquet(f"{sf0001}/source_records.parquet")
    last = records.agg(F.max("row_offset")).first()[0]
    pages = build_pages(records, 0, 64, dt.date(2026, 4, 1), int(last))
    published = publish_pages(spark, pages, f"{work}/landing")
    bodies = {r.file_name: r.body for r in pages.collect()}
    on_disk = {os.path.basename(p): open(p).read().rstrip("\n") for p in glob.glob(f"{work}/landing/*.json")}
    assert on_disk == bodies and sorted(r.file_name for r in published.collect()) == sorted(bodies)
    # Every page re-read as text holds exactly its records, in offset order.
    for name, text in on_disk.items():
        start, end = (int(x) for x in name.split("_")[2:4])
        expected = [r.record for r in records.where((F.col("row_offset") >= start) & (F.col("row_offset") < end)).orderBy("row_offset").collect()]
        assert text == "[" + ",".join(expected) + "]"
    # Publishing the same pages again never replaces a file.
    with pytest.raises(RuntimeError):
        publish_pages(spark, pages, f"{work}/landing")


def test_failed_middle_page_stops_the_cursor_before_it(spark, sf0001):
    from pagewise.plans.extract import build_pages
    from pagewise.sources.page_files import publish_pages
    from pagewise.plans.landing import cursor_of
    from pagewise.sources.landing import list_files

    work = run_dir(spark, "test-middle-page")
    landing_root = f"{work}/landing"
    records = spark.read.parquet(f"{sf0001}/source_records.parquet")
    last = records.agg(F.max("row_offset")).first()[0]
    day = dt.date(2026, 5, 1)
    pages = build_pages(records, 0, 50, day, int(last))
    names = sorted(((r.page_start, r.file_name) for r in pages.collect()))
    assert len(names) >= 3
    blocked_start, blocked_name = names[1]
    os.makedirs(landing_root, exist_ok=True)
    # A made-up file already holding the second page's name makes that page fail to publish.
    with open(f"{landing_root}/{blocked_name}", "w") as fh:
        fh.write("[]")
    with pytest.raises(RuntimeError):
        publish_pages(spark, pages, landing_root)
    landed = {os.path.basename(r.path) for r in list_files(spark, landing_root).collect()}
    assert names[0][1] in landed
    assert not any(name in landed for _, name in names[2:])
    listing = list_files(spark, landing_root).where(F.col("path").endswith(names[0][1]))
    assert cursor_of(listing).first().next_offset == blocked_start


def test_no_new_files_writes_nothing(spark, sf0001):
    from pagewise.sources.landing import list_files
    from pagewise.sources.versioned import path_exists

    work = run_dir(spark, "test-empty-zone")
    table = ingest.processed_store(spark, work)
    manifest = ingest.manifest_store(spark, work)
    listing = list_files(spark, f"{work}/absent-landing")
    assert listing.count() == 0
    result = ingest.ingest_new_files(spark, listing, ingest.no_records(spark), table, manifest, f"{work}/run")
    assert result.new_files == 0 and result.table_path is None and result.report_path is None
    assert result.table.count() == 0
    assert not path_exists(spark, f"{work}/processed") and not path_exists(spark, f"{work}/manifest")
    assert not path_exists(spark, f"{work}/run")


def test_upsert_after_append_leaves_one_row_per_key(spark, sf0001, tmp_path):
    from pagewise.operators.reshape import normalize
    from pagewise.plans.ingest import processed_store, upsert_keep_best
    from pagewise.sources.tables import landed_records

    batch = normalize(landed_records(spark, sf0001)).limit(20)
    for limit in (0, 1000):  # both ways of merging
        table = processed_store(spark, str(tmp_path / str(limit)))
        upsert_keep_best(table, batch)
        table.append(batch)
        upsert_keep_best(table, batch.limit(1), broadcast_keys_limit=limit)
        rows = table.read()
        assert rows.count() == rows.select(*SPENDING.key).distinct().count()


def test_append_leaves_existing_files_in_place(spark, tmp_path):
    from pagewise.sources.versioned import MANIFEST_SCHEMA, VersionedTable

    def rows(*paths):
        return spark.createDataFrame([(p,) for p in paths], MANIFEST_SCHEMA)

    seed = str(tmp_path / "seed")
    rows("a", "a").write.parquet(seed)
    table = VersionedTable(spark, str(tmp_path / "table"), MANIFEST_SCHEMA, seed)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "seed").iterdir()}
    table.append(rows("b"))
    table.append(rows("a"))
    assert sorted(r.path for r in table.read().collect()) == ["a", "a", "a", "b"]
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "seed").iterdir()} == before
    assert table.folders()[0] == seed and len(table.folders()) == 3 and not table.merged()
    table.write(rows("c"))
    assert table.merged() and [r.path for r in table.read().collect()] == ["c"]
