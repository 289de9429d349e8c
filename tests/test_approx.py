"""Approximate and sampling jobs, checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

from pagewise.operators.reshape import normalize
from pagewise.plans import reports
from pagewise.plans.merge import merged_spending


def test_approx_quantiles_rank_error(spark, sf001):
    merged = merged_spending(spark, sf001)
    values = {}
    for r in reports._drug_level(merged).collect():
        values.setdefault(r.year, []).append(r.total_spending)
    for r in reports.approx_spending_quantiles_of(merged).collect():
        vals = sorted(values[r.year])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
