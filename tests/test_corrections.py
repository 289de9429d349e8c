"""Withdrawn files and source corrections, against reference SQL and made-up rows with hand-written results."""

from __future__ import annotations

import pytest

from pagewise.operators.reshape import normalize
from pagewise.plans import corrections
from pagewise.plans.ingest import manifest_store, processed_store, upsert_keep_best
from pagewise.plans.merge import normalized_batch
from pagewise.spec import SPENDING
from tests.compare import assert_same, duck

CASES = [
    (corrections.withdraw_files, corrections.WITHDRAW_FILES_SQL),
    (corrections.apply_source_corrections, corrections.APPLY_SOURCE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def landed(spark, rows):
    """Wide records from (file, brand, spending of 2020)."""
    fields = [SPENDING.file_column, *SPENDING.wide_fields]
    given = [{SPENDING.file_column: f, "Brnd_Name": b, "Tot_Spndng_2020": v} for f, b, v in rows]
    return spark.createDataFrame([tuple(g.get(c) for c in fields) for g in given], ", ".join(f"{c} string" for c in fields))


def figures(df):
    return sorted((r.brand_name or "", r.total_spending) for r in df.where("year = '2020'").collect())


@pytest.fixture
def stores(spark, tmp_path):
    return processed_store(spark, str(tmp_path)), manifest_store(spark, str(tmp_path))


def test_withdrawn_files_give_way_to_the_remaining_ones(spark, stores):
    table, manifest = stores
    records = landed(spark, [("old", "A", "1"), ("bad", "A", "9"), ("bad", "B", "5"), ("old", "C", "2"), ("bad", None, "7"), ("cut", "A", "8"), ("cut", None, None)])
    upsert_keep_best(table, normalized_batch(records))
    path = table.current_path()
    none = corrections.withdraw(table, manifest, records, spark.createDataFrame([], "path string"))
    assert figures(none) == [("", 7.0), ("A", 9.0), ("B", 5.0), ("C", 2.0)] and table.current_path() == path
    for _ in range(2):
        found = corrections.withdraw(table, manifest, records, spark.createDataFrame([("bad",)], "path string"))
        assert figures(found) == [("A", 1.0), ("C", 2.0)]
        assert [r.path for r in manifest.read().collect()] == ["bad"]


def test_source_lowers_figures_and_deletes_nothing(spark, stores):
    table, manifest = stores
    upsert_keep_best(table, normalize(landed(spark, [("f", "A", "9"), ("f", "B", "5"), ("f", None, "4")])))
    source = normalize(landed(spark, [("", "A", "1"), ("", None, "2"), ("", "D", "3")]))
    for _ in range(2):
        found = corrections.correct_from_source(table, manifest, source, spark.createDataFrame([("f",)], "path string"))
        assert figures(found) == [("", 2.0), ("A", 1.0), ("B", 5.0), ("D", 3.0)]
    assert [r.path for r in manifest.read().collect()] == ["f"]
