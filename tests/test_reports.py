"""Reports over the merged processed table, checked against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from pagewise.plans import reports
from tests.compare import assert_same, duck

CASES = [
    (reports.spending_by_year, reports.SPENDING_BY_YEAR_SQL),
    (reports.top_drugs_by_year, reports.TOP_DRUGS_BY_YEAR_SQL),
    (reports.manufacturer_share, reports.MANUFACTURER_SHARE_SQL),
    (reports.yoy_growth, reports.YOY_GROWTH_SQL),
    (reports.generic_competition, reports.GENERIC_COMPETITION_SQL),
    (reports.spending_rollup, reports.SPENDING_ROLLUP_SQL),
    (reports.spending_wide_report, reports.SPENDING_WIDE_REPORT_SQL),
    (reports.outlier_rate_by_year, reports.OUTLIER_RATE_BY_YEAR_SQL),
    (reports.market_presence, reports.MARKET_PRESENCE_SQL),
    (reports.manufacturer_portfolio, reports.MANUFACTURER_PORTFOLIO_SQL),
    (reports.median_spending_by_year, reports.MEDIAN_SPENDING_BY_YEAR_SQL),
    (reports.generic_price_index, reports.GENERIC_PRICE_INDEX_SQL),
    (reports.market_entries, reports.MARKET_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
