"""Landing-zone and manifest jobs, checked against DuckDB reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagewise.plans import landing
from pagewise.sources.page_files import small_batches
from tests.compare import assert_same, duck

CASES = [
    (landing.high_water_mark, landing.HIGH_WATER_MARK_SQL),
    (landing.new_files, landing.NEW_FILES_SQL),
    (landing.merge_manifest, landing.MERGE_MANIFEST_SQL),
    (landing.manifest_orphans, landing.MANIFEST_ORPHANS_SQL),
    (landing.list_landing_files, landing.LIST_LANDING_FILES_SQL),
    (landing.malformed_file_names, landing.MALFORMED_FILE_NAMES_SQL),
    (landing.file_record_count_check, landing.FILE_RECORD_COUNT_CHECK_SQL),
    (landing.landing_by_day, landing.LANDING_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_job_matches_sql(spark, folder, job, sql):
    from tests.conftest import data_root
    import os

    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d), sql)


def test_landing_day_ignores_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted((str(r.landing_day), r.files, r.records) for r in landing.landing_by_day(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_page_bodies_reach_python_in_small_batches(spark):
    """Made-up pages of up to one megabyte, all in one partition."""
    pages = spark.range(40).coalesce(1).select(F.col("id").alias("page_start"), F.repeat(F.col("id").cast("string"), 1 << 19).alias("body"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows]})

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    with small_batches(spark, 8 << 20):
        found = [r.rows for r in pages.mapInArrow(sizes, "rows bigint").collect()]
    assert sum(found) == 40 and max(found) <= 20
    assert spark.conf.get(key) == before
