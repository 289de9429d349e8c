"""First load, next release, JSON manifest, history and reconciliation: made-up rows with hand-written results."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pagewise.plans import history, ingest, releases
from pagewise.plans.extract import paged_read_waves
from pagewise.plans.landing import new_files_of
from pagewise.sources.json_manifest import JsonManifest
from pagewise.sources.landing import list_files
from pagewise.sources.tables import landed_records, landing_listing
from pagewise.spec import SPENDING
from tests.compare import assert_same, duck

CASES = [
    (releases.initial_load, releases.INITIAL_LOAD_SQL),
    (history.spending_history, history.SPENDING_HISTORY_SQL),
    (history.source_reconciliation, history.SOURCE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_first_load_goes_past_gaps_and_sets_single_records_aside(spark, tmp_path):
    good = {o: json.dumps({"Brnd_Name": f"B{o}", "Tot_Spndng_2020": "1e3", "Tot_Clms_2020": ".5"}) for o in (0, 1, 3, 200)}
    bad = {2: '{"Brnd_Name": "cut', 4: '{"Other": "x"}', 5: "[]"}
    rows = sorted((good | bad).items())
    remote = str(tmp_path / "remote")
    spark.createDataFrame(rows, "row_offset bigint, record string").write.parquet(remote)
    table, manifest = ingest.processed_store(spark, str(tmp_path)), ingest.manifest_store(spark, str(tmp_path))

    def load(run):
        found = releases.first_load(
            spark, {"kind": "table", "path": remote}, str(tmp_path / "landing"), table, manifest, str(tmp_path / run), dt.date(2026, 1, 1), 3
        )
        return sorted((r.brand_name, r.total_spending, r.total_claims) for r in found.where("year = '2020'").collect())

    assert load("first") == [(f"B{o}", 1000.0, 0) for o in (0, 1, 200, 3)]
    aside = spark.read.parquet(str(tmp_path / "first" / "invalid_records"))
    assert sorted(r.row_offset for r in aside.collect()) == [2, 4, 5]
    files = {r.path for r in list_files(spark, str(tmp_path / "landing")).collect()}
    assert len(files) == 3 and {r.path for r in manifest.read().collect()} == files
    path = table.current_path()
    assert len(load("second")) == 4 and table.current_path() == path


def test_versions_neither_overlap_nor_leave_gaps(spark):
    nan = float("nan")
    values = [1.0, 1.0, 2.0, 1.0, None, None, nan, nan]
    rows = [("k", day, v) for day, v in enumerate(values)] + [(None, 5, 3.0), (None, 9, 3.0)]
    found = history.version_intervals(spark.createDataFrame(rows, "key string, day int, v double"), ["key"], ["v"], "day")
    got = sorted((r.key or "", r.valid_from, r.valid_to, str(r.v)) for r in found.collect())
    assert got == [
        ("", 5, None, "3.0"),
        ("k", 0, 2, "1.0"),
        ("k", 2, 3, "2.0"),
        ("k", 3, 4, "1.0"),  # a value that returns starts a new version
        ("k", 4, 6, "None"),
        ("k", 6, None, "nan"),
    ]


@pytest.mark.parametrize("buckets", [1, 64])
def test_differing_keys_with_null_and_nan(spark, buckets):
    nan = float("nan")
    source = [("same", 1.0), ("both null", None), ("both nan", nan), ("zero", 0.0), ("new", 1.0), ("low", 2.0), ("null low", 1.0), ("nan high", 1.0), ("high", None), (None, 1.0)]
    table = [("same", 1.0), ("both null", None), ("both nan", nan), ("zero", -0.0), ("old", None), ("low", 1.0), ("null low", None), ("nan high", nan), ("high", 1.0), (None, 2.0)]
    schema = "k string, v float"
    found = history.differing_keys(spark.createDataFrame(source, schema), spark.createDataFrame(table, schema), ["k"], "v", buckets)
    assert {r.k: r.status for r in found.collect()} == {
        "new": "missing", "old": "gone", "low": "too_low", "null low": "too_low", "nan high": "too_high", "high": "too_high", None: "too_high",
    }


def test_release_years_come_from_the_field_names(spark, tmp_path):
    rows = [("A", "9", "1", "5"), ("A", "9", "3", None)]
    release = spark.createDataFrame(rows, "Brnd_Name string, CAGR_Avg_Spnd_Per_Dsg_Unt_18_22 string, Tot_Spndng_2022 string, Tot_Spndng_2024 string")
    assert releases.release_spec(release.columns).periods == ("2022", "2024")
    table = ingest.processed_store(spark, str(tmp_path))
    for _ in range(2):  # merging a release again changes nothing
        merged = releases.merge_release(table, release)
        got = sorted((r.year, r.total_spending, r.cagr_avg_spend_per_dosage_unit_18_22) for r in merged.collect())
        assert got == [("2022", 3.0, None), ("2024", 5.0, None)]
        assert merged.columns == SPENDING.long_columns


def test_json_manifest_is_replaced_after_the_table(spark, sf0001, tmp_path):
    listing, records = landing_listing(spark, sf0001), landed_records(spark, sf0001)
    table = ingest.processed_store(spark, str(tmp_path / "table"))
    manifest = JsonManifest(spark, str(tmp_path / "manifest.json"))
    assert manifest.read().count() == 0  # a missing file means no paths
    (tmp_path / "manifest.json").write_text('{"other": 1}')

    def run(name):
        found = releases.ingest_with_json_manifest(spark, listing, records, table, manifest, str(tmp_path / name))
        return {r.path: r.processed for r in found.collect()}

    first = run("first")
    assert set(first) == {r.path for r in new_files_of(listing, ingest.manifest_store(spark, str(tmp_path / "none")).read()).collect()}
    saved = json.loads((tmp_path / "manifest.json").read_text())
    assert sorted(saved["processed_files"]) == sorted(p for p, processed in first.items() if processed)
    path = table.current_path()
    assert run("second") == {p: False for p, processed in first.items() if not processed}
    assert table.current_path() == path and json.loads((tmp_path / "manifest.json").read_text()) == saved
    (tmp_path / "broken.json").write_text('{"processed_files": ["a"')
    with pytest.raises(Exception, match="(?i)malformed"):
        JsonManifest(spark, str(tmp_path / "broken.json")).read().collect()


def test_large_remote_is_read_in_few_growing_waves(spark, tmp_path):
    """Made-up records with a gap; pages of two records would take 100 waves of the same size."""
    offsets = [*range(700), *range(740, 840)]
    rows = [(o, f"r{o}") for o in offsets]
    spark.createDataFrame(rows, "row_offset bigint, record string").repartition(3).write.parquet(str(tmp_path / "remote"))
    fetcher = {"kind": "table", "path": str(tmp_path / "remote")}
    read = paged_read_waves(spark, fetcher, 0, 2, str(tmp_path / "pages"), wave_pages=4, past_gaps=True)
    assert sorted(map(tuple, read.collect())) == rows
    assert len(list((tmp_path / "pages").glob("wave=*"))) < 10
    assert spark.read.parquet(str(tmp_path / "pages")).where("page_start != row_offset - row_offset % 2").count() == 0
