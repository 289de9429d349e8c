"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import pytest

from pagewise.__main__ import find_job, main
from pagewise.plans import reports


def test_find_job():
    assert find_job("spending_by_year") is reports.spending_by_year
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "by_year")
    assert main(["spending_by_year", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == reports.spending_by_year(spark, sf0001).count()
