"""Coverage, overlap, late-landing and backfill jobs against brute-force SQL over every offset."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pagewise.operators.dominance import _above_left
from pagewise.plans import coverage
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (coverage.landing_coverage, coverage.LANDING_COVERAGE_SQL),
    (coverage.duplicate_landings, coverage.DUPLICATE_LANDINGS_SQL),
    (coverage.late_landings, coverage.LATE_LANDINGS_SQL),
    (coverage.backfill_gaps, coverage.BACKFILL_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_job_matches_sql(spark, folder, job, sql):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck(d), sql)


def test_above_left_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        n = int(rng.integers(1, 60))
        key = rng.integers(0, 6, n)
        y = rng.integers(0, 6, n)
        brute = [int(np.sum((key > key[i]) & (y < y[i]))) for i in range(n)]
        assert _above_left(key, y).tolist() == brute


def test_dominance_counts_with_many_slices(spark):
    from pagewise.operators.dominance import dominance_counts

    rng = np.random.default_rng(5)
    pts = [(str(i), int(x), int(y)) for i, (x, y) in enumerate(zip(rng.integers(0, 40, 300), rng.integers(0, 40, 300)))]
    df = spark.createDataFrame(pts, "id string, x long, y long")
    got = {r.id: r.overtaken for r in dominance_counts(df, blocks=7, buckets=5).collect()}
    for i, x, y in pts:
        assert got[i] == sum(1 for _, x2, y2 in pts if x2 > x and y2 < y)


def test_overlapping_pairs_equal_brute_force(spark):
    import random

    from pagewise.operators.intervals import overlapping_pairs

    rng = random.Random(1)
    ranges = [(f"r{i:02d}", s, s + rng.choice([1, 2, 7, 8, 30])) for i in range(60) for s in [rng.randint(-20, 200)]]
    ranges += [("huge", 3, 10**12), ("twin", 3, 10**12), ("far", 10**12 - 1, 10**12 + 5)]
    expected = sorted(
        (*sorted((a[0], b[0])), max(a[1], b[1]), min(a[2], b[2]), a[1:] == b[1:])
        for i, a in enumerate(ranges)
        for b in ranges[:i]
        if max(a[1], b[1]) < min(a[2], b[2])
    )
    found = overlapping_pairs(spark.createDataFrame(ranges, "id string, start bigint, end bigint"))
    assert sorted(tuple(r) for r in found.collect()) == expected
